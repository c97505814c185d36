-- Rows whose age by elapsed months differs from completed calendar years (as of 2025-05-08).
WITH p AS (
  SELECT "index", user_id,
         CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(date_of_birth AS DATE) END AS dob
  FROM persons
), a AS (
  SELECT "index", user_id, dob,
         CAST(floor(((year(DATE '2025-05-08') - year(dob)) * 12 + (month(DATE '2025-05-08') - month(dob))
              + CASE WHEN day(dob) = day(DATE '2025-05-08')
                          OR (dob = last_day(dob) AND DATE '2025-05-08' = last_day(DATE '2025-05-08')) THEN 0
                     ELSE (day(DATE '2025-05-08') - day(dob)) / 31.0 END) / 12) AS INTEGER) AS age_months,
         CAST(CASE WHEN dob <= DATE '2025-05-08'
                   THEN (2025 - year(dob)) - CASE WHEN 508 < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END
                   ELSE -((year(dob) - 2025) - CASE WHEN month(dob) * 100 + day(dob) < 508 THEN 1 ELSE 0 END) END
              AS INTEGER) AS age_years
  FROM p
  WHERE dob IS NOT NULL
)
SELECT "index", user_id, dob AS date_of_birth, age_months, age_years
FROM a
WHERE age_months <> age_years
