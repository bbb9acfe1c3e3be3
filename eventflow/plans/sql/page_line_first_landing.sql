-- Landed lines with re-landed copies (name-rN.ext) collapsed to the earliest landing.
WITH k AS (SELECT *, regexp_replace(file, '-r[0-9]+(\.[^./]*)$', '\1') AS original_file FROM page_event_lines)
SELECT original_file, line_no, arg_min(file, (recv_ts, file)) AS file, arg_min(value, (recv_ts, file)) AS value,
       min(recv_ts) AS recv_ts, count(*)::BIGINT AS landings
FROM k GROUP BY original_file, line_no
