-- Per schema version with earlier ones: can it read every earlier version, and the lowest it cannot.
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
), pairs AS (
  SELECT r.subject, r.version, w.version AS wver,
         CASE WHEN ww.type IS NULL THEN r.has_default
              ELSE ww.type = r.type
                   OR (ww.type = 'int' AND r.type IN ('long', 'float', 'double'))
                   OR (ww.type = 'long' AND r.type IN ('float', 'double'))
                   OR (ww.type = 'float' AND r.type = 'double')
                   OR (ww.type = 'string' AND r.type = 'bytes')
                   OR (ww.type = 'bytes' AND r.type = 'string') END AS ok
  FROM ff r
  JOIN v w ON w.subject = r.subject AND w.rnk < r.rnk
  LEFT JOIN ff ww ON ww.subject = r.subject AND ww.version = w.version AND ww.name = r.name
), conflicts AS (
  SELECT subject, version, wver FROM pairs GROUP BY subject, version, wver HAVING NOT bool_and(ok)
)
SELECT rd.subject, CAST(rd.version AS INTEGER) AS version, min(c.wver) IS NULL AS compatible_all,
       CAST(min(c.wver) AS INTEGER) AS first_conflict
FROM readers rd LEFT JOIN conflicts c ON c.subject = rd.subject AND c.version = rd.version
GROUP BY rd.subject, rd.version
