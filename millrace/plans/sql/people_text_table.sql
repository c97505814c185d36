-- The people rows with every column as text, in the text table's column order.
SELECT CAST("index" AS VARCHAR) AS "index", user_id, first_name, last_name, email, phone, date_of_birth, job_title, sex
FROM persons
