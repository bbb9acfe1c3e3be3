-- Page-events records from each partition's earliest offset plus 100 onwards.
WITH r AS (SELECT * FROM kafka_records WHERE topic = 'page-events'),
s AS (SELECT partition, min("offset") + 100 AS start FROM r GROUP BY partition)
SELECT r.partition, r."offset", try(decode(r.value)) AS line
FROM r JOIN s ON r.partition = s.partition WHERE r."offset" >= s.start
