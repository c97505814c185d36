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
), history AS (
WITH RECURSIVE top AS (SELECT max(id) AS id FROM app_users),
accounts AS (
    SELECT id, name, email, created_at, NULL::TIMESTAMPTZ AS made_at, NULL::BIGINT AS made_by FROM app_users
    UNION ALL
    SELECT top.id + row_number() OVER (ORDER BY edited_at, edit_id), name, email, edited_at, edited_at, edit_id
    FROM user_edits, top WHERE action = 'insert'
), later AS (
    SELECT a.id, e.action, e.name, e.email, e.edited_at, e.edit_id,
        count(*) FILTER (action = 'delete') OVER (PARTITION BY a.id ORDER BY e.edited_at, e.edit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS deletes
    FROM user_edits e JOIN accounts a ON a.id = e.user_id
    WHERE e.action IN ('update', 'delete') AND (a.made_by IS NULL OR (e.edited_at, e.edit_id) > (a.made_at, a.made_by))
), changes AS (
    SELECT id, 'create' AS action, name, email, created_at AS began, NULL::TIMESTAMPTZ AS edited_at, NULL::BIGINT AS edit_id FROM accounts
    UNION ALL
    SELECT id, action, name, email, edited_at, edited_at, edit_id FROM later WHERE deletes = 0
), spans AS (
    SELECT id, action, name, email, began AS valid_from, (row_number() OVER w)::INTEGER AS version, lead(began) OVER w AS valid_to
    FROM changes WINDOW w AS (PARTITION BY id ORDER BY edited_at NULLS FIRST, edit_id NULLS FIRST)
)
SELECT id, version, name, email, valid_from, valid_to FROM spans WHERE action <> 'delete'
)
SELECT "partition", "offset", event_time, event_id, user_id, event_type, version, name, email
FROM events LEFT JOIN history ON id = user_id AND valid_from <= event_time AND (valid_to IS NULL OR event_time < valid_to)
