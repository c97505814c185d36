WITH t AS (
  SELECT *, regexp_replace(Data_value, '^\s+|\s+$', '', 'g') AS dv FROM series_obs
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(dv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity')
                 THEN try_cast(dv AS DOUBLE) END AS v
  FROM t
), quarters AS (
  SELECT Series_reference, UNITS, Period, avg(v / 100) AS value, Period[6:7]::INTEGER AS month, Period[1:4]::INTEGER * 4 + month // 3 AS quarter
  FROM parsed
  WHERE isfinite(v) AND Series_reference IS NOT NULL AND Series_title_1 = 'Actual' AND regexp_full_match(Period, '[0-9]{4}\.(03|06|09|12)')
  GROUP BY ALL
), trends AS (
  SELECT q.*, (a.value / 2 + b.value + q.value + c.value + d.value / 2) / 4 AS trend
  FROM quarters q
  LEFT JOIN quarters a ON (a.Series_reference, a.UNITS, a.quarter) = (q.Series_reference, q.UNITS, q.quarter - 2)
  LEFT JOIN quarters b ON (b.Series_reference, b.UNITS, b.quarter) = (q.Series_reference, q.UNITS, q.quarter - 1)
  LEFT JOIN quarters c ON (c.Series_reference, c.UNITS, c.quarter) = (q.Series_reference, q.UNITS, q.quarter + 1)
  LEFT JOIN quarters d ON (d.Series_reference, d.UNITS, d.quarter) = (q.Series_reference, q.UNITS, q.quarter + 2)
), effects AS (
  SELECT Series_reference, UNITS, month, avg(value - trend) AS effect FROM trends WHERE trend IS NOT NULL GROUP BY ALL
), centres AS (
  SELECT Series_reference, UNITS, avg(effect) AS centre FROM effects GROUP BY ALL HAVING count(*) = 4
)
SELECT Series_reference, UNITS, Period, value, trend, effect - centre AS seasonal, value - (effect - centre) AS adjusted
FROM trends LEFT JOIN effects USING (Series_reference, UNITS, month) LEFT JOIN centres USING (Series_reference, UNITS)
