-- Each action with the latest earlier profile of its id (profiles first on equal arrival time).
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
), m AS (
  SELECT id, arrival_ts, 1 AS side, seq, event_id, NULL::STRUCT(age VARCHAR, city VARCHAR, pseq BIGINT) AS prof FROM a
  UNION ALL
  SELECT id, arrival_ts, 0, seq, NULL, {'age': age, 'city': city, 'pseq': seq} FROM p
), s AS (
  SELECT *, last_value(prof IGNORE NULLS) OVER (PARTITION BY id ORDER BY arrival_ts, side, seq
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest
  FROM m)
SELECT seq AS action_seq, id, event_id, latest.age AS age, latest.city AS city, latest.pseq AS profile_seq,
       concat_ws(',', id, event_id, coalesce(latest.age, 'null'), coalesce(latest.city, 'null')) AS line
FROM s WHERE side = 1
