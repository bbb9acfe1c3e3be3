-- Every record with its value decoded as UTF-8 (null and ok = false when not decodable).
SELECT topic, partition, "offset", try(decode(value)) AS line, try(decode(value)) IS NOT NULL AS ok
FROM kafka_records
