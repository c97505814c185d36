-- One row per data test of the two people models, with its failure count.
WITH age_model AS (
  SELECT user_id,
         CASE WHEN dob <= DATE '2025-05-08'
              THEN (2025 - year(dob)) - CASE WHEN 508 < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END
              ELSE -((year(dob) - 2025) - CASE WHEN month(dob) * 100 + day(dob) < 508 THEN 1 ELSE 0 END) END AS age
  FROM (SELECT user_id, CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             THEN try_cast(date_of_birth AS DATE) END AS dob FROM persons)
), name_model AS (
  SELECT user_id, first_name FROM persons WHERE first_name IS NOT NULL AND first_name LIKE 'J%'
), results AS (
  SELECT 'filter_user_with_first_name' AS model, 'not_null' AS test, 'user_id' AS "column",
         (SELECT count(*) FROM name_model WHERE user_id IS NULL) AS failures
  UNION ALL
  SELECT 'filter_user_with_first_name', 'unique', 'user_id',
         (SELECT count(*) FROM (SELECT user_id FROM name_model WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'filter_user_with_first_name', 'not_null', 'first_name', (SELECT count(*) FROM name_model WHERE first_name IS NULL)
  UNION ALL
  SELECT 'calculate_age', 'not_null', 'user_id', (SELECT count(*) FROM age_model WHERE user_id IS NULL)
  UNION ALL
  SELECT 'calculate_age', 'not_null', 'age', (SELECT count(*) FROM age_model WHERE age IS NULL)
  UNION ALL
  SELECT 'calculate_age', 'age_check', 'age', (SELECT count(*) FROM age_model WHERE age IS NULL OR age < 0 OR age > 120)
)
SELECT model, test, "column", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results
