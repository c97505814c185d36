-- People rows as read back from CSV with the declared schema: empty text is NULL.
SELECT "index",
       nullif(user_id, '') AS user_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(sex, '') AS sex, nullif(email, '') AS email, nullif(phone, '') AS phone,
       CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(date_of_birth AS DATE) END AS date_of_birth,
       nullif(job_title, '') AS job_title
FROM persons
