WITH messages AS (
    SELECT DISTINCT "partition", "offset", "timestamp", TRY(decode(value)) AS body
    FROM topic_messages WHERE topic = 'events'
), objects AS (
    SELECT * FROM messages WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), events AS (
    SELECT "partition", "offset", "timestamp" AS event_time,
        CASE WHEN json_type(body, '$.event_id') IN ('UBIGINT', 'BIGINT') THEN (body ->> '$.event_id')::BIGINT END AS event_id,
        CASE WHEN json_type(body, '$.user_id') IN ('UBIGINT', 'BIGINT') THEN (body ->> '$.user_id')::BIGINT END AS user_id,
        CASE WHEN json_type(body, '$.event_type') = 'VARCHAR' THEN body ->> '$.event_type' END AS event_type
    FROM objects
)
SELECT "partition", "offset", event_time, event_id, user_id, event_type, name, email, id IS NOT NULL AS known
FROM events LEFT JOIN app_users ON id = user_id
