-- Pairs of an action and a profile with equal id in the same 20 s arrival window.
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
SELECT a.seq AS action_seq, p.seq AS profile_seq, a.id, a.event_id, p.age, p.city,
       make_timestamp((epoch_ms(a.arrival_ts) // 20000 * 20000) * 1000) AS window_start,
       concat_ws(',', a.id, a.event_id, p.id, p.age, p.city) AS line
FROM a JOIN p ON a.id = p.id AND epoch_ms(a.arrival_ts) // 20000 = epoch_ms(p.arrival_ts) // 20000
