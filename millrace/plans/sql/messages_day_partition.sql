-- Message log rows with a time, with the UTC day of that time.
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM topic_messages
WHERE "timestamp" IS NOT NULL
