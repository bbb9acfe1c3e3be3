-- Per id and 30 s arrival window, sorted seqs of actions and of profiles.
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
), u AS (
  SELECT id, epoch_ms(arrival_ts) // 30000 AS w, seq, 'a' AS side FROM a
  UNION ALL SELECT id, epoch_ms(arrival_ts) // 30000, seq, 'p' FROM p)
SELECT id, make_timestamp(w * 30000 * 1000) AS window_start,
       coalesce(list(seq ORDER BY seq) FILTER (WHERE side = 'a'), []::BIGINT[]) AS action_seqs,
       coalesce(list(seq ORDER BY seq) FILTER (WHERE side = 'p'), []::BIGINT[]) AS profile_seqs
FROM u GROUP BY id, w
