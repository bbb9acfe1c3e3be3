-- Page-events records below each partition's earliest offset plus 1000.
WITH r AS (SELECT * FROM kafka_records WHERE topic = 'page-events'),
e AS (SELECT partition, min("offset") + 1000 AS stop FROM r GROUP BY partition)
SELECT r.partition, r."offset", try(decode(r.value)) AS line
FROM r JOIN e ON r.partition = e.partition WHERE r."offset" < e.stop
