-- One row per word occurrence with its 1-based position in the line.
WITH s AS (SELECT path, mtime, line_no, CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f FROM text_lines)
SELECT path, mtime, line_no, unnest(generate_series(1, len(f)))::INTEGER AS word_no, unnest(f) AS word FROM s
