-- Latest parsed profile per id (greatest arrival time, then seq).
WITH a AS (
  SELECT seq, arrival_ts, f[1] AS id, f[2] AS event_id
  FROM (SELECT seq, arrival_ts, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM action_lines) WHERE len(f) >= 2
), p AS (
  SELECT seq, arrival_ts, f[1] AS id, f[2] AS age, f[3] AS city
  FROM (SELECT seq, arrival_ts, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f FROM profile_lines) WHERE len(f) >= 3
)
SELECT id, age, city, seq, arrival_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ts DESC, seq DESC) AS rk FROM p)
WHERE rk = 1
