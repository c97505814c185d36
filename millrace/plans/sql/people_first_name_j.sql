-- The name model: text rows whose first name starts with a capital J.
SELECT CAST("index" AS VARCHAR) AS "index", user_id, first_name, last_name, email, phone, date_of_birth, job_title
FROM persons
WHERE first_name IS NOT NULL AND first_name LIKE 'J%'
