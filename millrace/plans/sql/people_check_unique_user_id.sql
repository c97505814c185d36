-- Repeated non-NULL user ids among rows whose first name starts with a capital J.
SELECT user_id, count(*) AS n_records
FROM persons
WHERE first_name LIKE 'J%' AND user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) > 1
