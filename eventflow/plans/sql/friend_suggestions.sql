-- Ten non-friends per user by number of common friends.
WITH j AS (SELECT try_cast(json_extract_string(value, '$.uid') AS BIGINT) AS uid,
                  unnest(try_cast(json_extract(value, '$.friends') AS JSON[])) AS f FROM user_info_lines WHERE json_valid(value)),
n AS (SELECT uid, try_cast(json_extract_string(f, '$.fid') AS BIGINT) AS fid FROM j),
e AS (SELECT uid AS a, fid AS b FROM n WHERE uid <> fid UNION SELECT fid, uid FROM n WHERE uid <> fid),
c AS (SELECT x.a AS uid, y.b AS suggested_uid, count(*)::BIGINT AS common
      FROM e x JOIN e y ON x.b = y.a AND x.a <> y.b WHERE (x.a, y.b) NOT IN (SELECT (a, b) FROM e) GROUP BY ALL)
SELECT uid, (row_number() OVER (PARTITION BY uid ORDER BY common DESC, suggested_uid))::INT AS rank, suggested_uid, common
FROM c QUALIFY rank <= 10
