-- Parsed actions with an integer id: the id as BIGINT and the event upper-cased.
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
SELECT seq, id_num, upper(event_id) AS event_upper FROM (
  SELECT seq, event_id, CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS id_num
  FROM a)
WHERE id_num IS NOT NULL
