-- Versions of each profile that changed it, from the snapshot and the update lines, with their time spans.
WITH v AS (SELECT id, updated_ts AS t, -1 AS seq, age, city FROM profile_snapshot
           UNION ALL SELECT f[1], arrival_ts, seq, f[2], f[3]
           FROM (SELECT arrival_ts, seq, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM profile_lines) WHERE len(f) >= 3),
one AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id, t ORDER BY seq DESC) = 1),
changed AS (SELECT * FROM one WINDOW w AS (PARTITION BY id ORDER BY t)
            QUALIFY row_number() OVER w = 1 OR age IS DISTINCT FROM lag(age) OVER w OR city IS DISTINCT FROM lag(city) OVER w)
SELECT id, t AS valid_from, lead(t) OVER (PARTITION BY id ORDER BY t) AS valid_to, age, city FROM changed
