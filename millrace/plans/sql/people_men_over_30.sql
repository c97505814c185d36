-- The people rows of men older than 30.
SELECT * FROM (
WITH p AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(date_of_birth AS DATE) END AS dob
  FROM persons
)
SELECT "index", user_id, first_name, last_name, sex, email, phone, dob AS date_of_birth,
       replace(upper(job_title), 'ß', 'SS') AS job_title,
       CAST(floor(((year(DATE '2025-05-08') - year(dob)) * 12 + (month(DATE '2025-05-08') - month(dob))
            + CASE WHEN day(dob) = day(DATE '2025-05-08')
                        OR (dob = last_day(dob) AND DATE '2025-05-08' = last_day(DATE '2025-05-08')) THEN 0
                   ELSE (day(DATE '2025-05-08') - day(dob)) / 31.0 END) / 12) AS INTEGER) AS age
FROM p
) WHERE sex = 'Male' AND age > 30
