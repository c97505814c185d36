-- Sum of the strictly parsed integer value per variable, year and raw value text.
WITH t AS (
  SELECT Variable_name, Variable_code, "Year", "Value", regexp_replace("Value", '^\s+|\s+$', '', 'g') AS tv
  FROM survey_values
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(tv, '[+-]?[0-9]+') THEN try_cast(tv AS BIGINT) END AS v FROM t
)
SELECT Variable_name, Variable_code, "Year", "Value", Variable_name || Variable_code AS NameCode,
       CAST(sum(v) AS BIGINT) AS total_count
FROM typed
WHERE v IS NOT NULL
GROUP BY Variable_name, Variable_code, "Year", "Value"
