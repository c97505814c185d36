-- One row per object element of the JSON array bodies of successful responses.
WITH ok AS (
  SELECT response_id, CAST(body AS JSON) AS j
  FROM api_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), el AS (
  SELECT response_id, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i, j FROM ok
), e AS (
  SELECT response_id, i, json_extract(j, '$[' || i || ']') AS o FROM el
)
SELECT response_id, CAST(i + 1 AS INTEGER) AS position,
       CASE WHEN json_type(o, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(o, '$.id') AS BIGINT) END AS id,
       json_extract_string(o, '$.name') AS name, json_extract_string(o, '$.email') AS email
FROM e
WHERE json_type(o) = 'OBJECT'
