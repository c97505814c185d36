-- Survey rows whose Value is a valid 64-bit integer, unchanged.
SELECT *
FROM survey_values
WHERE CASE WHEN regexp_full_match(regexp_replace("Value", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
           THEN try_cast(regexp_replace("Value", '^\s+|\s+$', '', 'g') AS BIGINT) END IS NOT NULL
