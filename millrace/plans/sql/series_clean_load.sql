-- Series rows with a parsable value, divided by 100, and with reference and period present.
WITH t AS (
  SELECT *, regexp_replace(Data_value, '^\s+|\s+$', '', 'g') AS dv FROM series_obs
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(dv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity')
                 THEN try_cast(dv AS DOUBLE) END AS v
  FROM t
)
SELECT Series_reference, Period, v / 100 AS Data_value, Suppressed, STATUS, UNITS, Magnitude, Subject, "Group",
       Series_title_1, Series_title_2
FROM parsed
WHERE v IS NOT NULL AND Series_reference IS NOT NULL AND Period IS NOT NULL
