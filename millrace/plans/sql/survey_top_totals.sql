-- The ten largest survey totals, ties broken by name, year, value and code.
WITH t AS (
  SELECT Variable_name, Variable_code, "Year", "Value", regexp_replace("Value", '^\s+|\s+$', '', 'g') AS tv
  FROM survey_values
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(tv, '[+-]?[0-9]+') THEN try_cast(tv AS BIGINT) END AS v FROM t
), totals AS (
  SELECT Variable_name, Variable_code, "Year", "Value", Variable_name || Variable_code AS NameCode,
         CAST(sum(v) AS BIGINT) AS total_count
  FROM typed WHERE v IS NOT NULL
  GROUP BY Variable_name, Variable_code, "Year", "Value"
)
SELECT *, CAST(row_number() OVER (ORDER BY total_count DESC, Variable_name, "Year", "Value", Variable_code) AS INTEGER) AS rank
FROM totals
ORDER BY total_count DESC, Variable_name, "Year", "Value", Variable_code
LIMIT 10
