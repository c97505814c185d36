-- Men older than 30 per age, age by elapsed months as of 2025-05-08.
WITH p AS (
  SELECT sex,
         CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(date_of_birth AS DATE) END AS dob
  FROM persons
), a AS (
  SELECT sex,
         CAST(floor(((year(DATE '2025-05-08') - year(dob)) * 12 + (month(DATE '2025-05-08') - month(dob))
              + CASE WHEN day(dob) = day(DATE '2025-05-08')
                          OR (dob = last_day(dob) AND DATE '2025-05-08' = last_day(DATE '2025-05-08')) THEN 0
                     ELSE (day(DATE '2025-05-08') - day(dob)) / 31.0 END) / 12) AS INTEGER) AS age
  FROM p
)
SELECT age, count(*) AS count
FROM a
WHERE sex = 'Male' AND age > 30
GROUP BY age
