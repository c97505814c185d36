-- One message per people row: the user id as key, the row as JSON under the file's header names,
-- and its place among the messages of its key in index order.
SELECT encode(user_id) AS "key",
       encode(CAST(json_object('Index', "index", 'User Id', user_id, 'First Name', first_name, 'Last Name', last_name,
                               'Sex', sex, 'Email', email, 'Phone', phone, 'Date of birth', date_of_birth,
                               'Job Title', job_title) AS VARCHAR)) AS "value",
       row_number() OVER (PARTITION BY user_id ORDER BY "index") AS seq
FROM persons
