-- The ten largest totals at or above 100 with an age from 1 to 100 fixed by seed 42 and the group.
WITH t AS (
  SELECT Variable_name, Variable_code, "Year", "Value", regexp_replace("Value", '^\s+|\s+$', '', 'g') AS tv
  FROM survey_values
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(tv, '[+-]?[0-9]+') THEN try_cast(tv AS BIGINT) END AS v FROM t
), totals AS (
  SELECT Variable_name, Variable_code, "Year", "Value", Variable_name || Variable_code AS NameCode,
         CAST(sum(v) AS BIGINT) AS total_count
  FROM typed WHERE v >= 100
  GROUP BY Variable_name, Variable_code, "Year", "Value"
), top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_count DESC, Variable_name, "Year", "Value", Variable_code) AS INTEGER) AS rank
  FROM totals
  ORDER BY total_count DESC, Variable_name, "Year", "Value", Variable_code
  LIMIT 10
)
SELECT *,
       CAST(1 + (CAST(('0x' || substr(md5('42:' || CAST(json_object('Variable_name', Variable_name, 'Variable_code', Variable_code,
                                                                      'Year', "Year", 'Value', "Value") AS VARCHAR)), 1, 15)) AS BIGINT) % 100)
            AS INTEGER) AS Age
FROM top
