-- People rows read back from CSV with every value as text; empty text reads as NULL.
SELECT CAST("index" AS VARCHAR) AS "index",
       nullif(user_id, '') AS user_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(sex, '') AS sex, nullif(email, '') AS email, nullif(phone, '') AS phone,
       nullif(date_of_birth, '') AS date_of_birth, nullif(job_title, '') AS job_title
FROM persons
