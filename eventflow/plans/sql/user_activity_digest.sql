-- Per id and 30 s window: actions by kind, profile updates, and the latest profile before the window's end.
WITH a AS (SELECT f[1] AS id, f[2] AS event_id, epoch_ms(arrival_ts) // 30000 * 30000 AS w
           FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM action_lines) WHERE len(f) >= 2),
p AS (SELECT f[1] AS id, f[2] AS age, f[3] AS city, arrival_ts, seq, epoch_ms(arrival_ts) // 30000 * 30000 AS w
      FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM profile_lines) WHERE len(f) >= 3),
cells AS (SELECT id, w FROM a UNION SELECT id, w FROM p),
kinds AS (SELECT id, w, map_from_entries(list((event_id, n))) AS kinds
          FROM (SELECT id, w, event_id, count(*)::BIGINT AS n FROM a GROUP BY ALL) GROUP BY id, w),
updates AS (SELECT id, w, count(*)::BIGINT AS n, arg_max(struct_pack(age, city), (arrival_ts, seq)) AS profile FROM p GROUP BY id, w)
SELECT id, make_timestamp(w * 1000) AS window_start, coalesce(kinds, MAP {}) AS kinds, profile_updates, latest.age AS age, latest.city AS city
FROM (SELECT id, w, kinds, coalesce(n, 0) AS profile_updates, last_value(profile IGNORE NULLS) OVER (PARTITION BY id ORDER BY w) AS latest
      FROM cells LEFT JOIN kinds USING (id, w) LEFT JOIN updates USING (id, w))
