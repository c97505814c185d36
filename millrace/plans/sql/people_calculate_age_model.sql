-- The age model: text columns plus age in completed calendar years as of 2025-05-08.
WITH p AS (
  SELECT CAST("index" AS VARCHAR) AS "index", user_id, first_name, last_name, email, phone, date_of_birth, job_title,
         CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(date_of_birth AS DATE) END AS dob
  FROM persons
)
SELECT "index", user_id, first_name, last_name, email, phone, date_of_birth, job_title,
       CAST(CASE WHEN dob <= DATE '2025-05-08'
                 THEN (2025 - year(dob)) - CASE WHEN 508 < month(dob) * 100 + day(dob) THEN 1 ELSE 0 END
                 ELSE -((year(dob) - 2025) - CASE WHEN month(dob) * 100 + day(dob) < 508 THEN 1 ELSE 0 END) END
            AS INTEGER) AS age
FROM p
