WITH messages AS (
    SELECT "partition", "offset", "timestamp", TRY(decode(value)) AS body
    FROM topic_messages WHERE topic = 'kv'
), payloads AS (
    SELECT "partition", "offset", "timestamp", TRY(body ->> '$.key') AS key, TRY(body ->> '$.value') AS value
    FROM messages WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT DISTINCT key, value, "partition", "offset", "timestamp" AS updated_at
FROM payloads WHERE key IS NOT NULL
QUALIFY rank() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
