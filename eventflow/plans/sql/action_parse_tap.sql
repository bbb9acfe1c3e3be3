-- Every action line with its raw text, parse flag and parsed fields.
SELECT seq, value AS raw, len(f) >= 2 AS parsed,
       CASE WHEN len(f) >= 2 THEN f[1] END AS id, CASE WHEN len(f) >= 2 THEN f[2] END AS event_id
FROM (SELECT seq, arrival_ts, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM action_lines)
