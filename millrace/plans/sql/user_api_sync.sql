WITH bodies AS (
    SELECT response_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM api_responses WHERE http_status = 200
), entries AS (
    SELECT response_id, fetched_at, unnest(CASE WHEN json_type(body) = 'ARRAY' THEN from_json(body, '["JSON"]') END) AS entry,
        generate_subscripts(CASE WHEN json_type(body) = 'ARRAY' THEN from_json(body, '["JSON"]') END, 1) AS place
    FROM bodies
), fetched AS (
    SELECT (entry ->> '$.id')::BIGINT AS id, entry ->> '$.name' AS name, entry ->> '$.email' AS email, fetched_at
    FROM entries WHERE json_type(entry) = 'OBJECT' AND json_type(entry, '$.id') IN ('UBIGINT', 'BIGINT')
    QUALIFY row_number() OVER (PARTITION BY (entry ->> '$.id')::BIGINT ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
)
SELECT coalesce(f.id, u.id) AS id, CASE WHEN f.id IS NULL THEN u.name ELSE f.name END AS name,
    CASE WHEN f.id IS NULL THEN u.email ELSE f.email END AS email, CASE WHEN u.id IS NULL THEN f.fetched_at ELSE u.created_at END AS created_at
FROM app_users u FULL JOIN fetched f ON u.id = f.id
