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
), active AS (
    SELECT user_id, event_time::DATE AS day, count(*) AS events FROM events WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT day, sum(events)::BIGINT AS events, count(*) AS active_users,
    count(*) FILTER (NOT EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.day < a.day)) AS new_users,
    count(*) FILTER (EXISTS (FROM active b WHERE b.user_id = a.user_id AND b.day = a.day - 1)) AS returning_users
FROM active a GROUP BY day
