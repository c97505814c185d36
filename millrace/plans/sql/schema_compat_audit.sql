-- Per schema version with an earlier one: can it read data of the version just before it?
WITH v AS (
  SELECT subject, version, schema_json, dense_rank() OVER (PARTITION BY subject ORDER BY version) AS rnk
  FROM schema_versions
), f AS (
  SELECT subject, version, rnk, unnest(CAST(json_extract(schema_json, '$.fields') AS JSON[])) AS fj FROM v
), ff AS (
  SELECT subject, version, rnk, json_extract_string(fj, '$.name') AS name, json_extract_string(fj, '$.type') AS type,
         json_exists(fj, '$.default') AS has_default
  FROM f
), readers AS (
  SELECT DISTINCT subject, version, rnk FROM v WHERE rnk > 1
), checks AS (
  SELECT r.subject, r.version,
         CASE WHEN w.type IS NULL THEN r.has_default
              ELSE w.type = r.type
                   OR (w.type = 'int' AND r.type IN ('long', 'float', 'double'))
                   OR (w.type = 'long' AND r.type IN ('float', 'double'))
                   OR (w.type = 'float' AND r.type = 'double')
                   OR (w.type = 'string' AND r.type = 'bytes')
                   OR (w.type = 'bytes' AND r.type = 'string') END AS ok
  FROM ff r LEFT JOIN ff w ON w.subject = r.subject AND w.rnk = r.rnk - 1 AND w.name = r.name
  WHERE r.rnk > 1
)
SELECT rd.subject, CAST(rd.version AS INTEGER) AS version, coalesce(bool_and(c.ok), true) AS compatible
FROM readers rd LEFT JOIN checks c ON c.subject = rd.subject AND c.version = rd.version
GROUP BY rd.subject, rd.version
