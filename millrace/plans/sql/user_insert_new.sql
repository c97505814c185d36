-- The account snapshot plus one account per insert edit, numbered after the largest id.
SELECT id, name, email, created_at FROM app_users
UNION ALL
SELECT (SELECT max(id) FROM app_users) + row_number() OVER (ORDER BY edited_at, edit_id) AS id, name, email,
       edited_at AS created_at
FROM user_edits
WHERE action = 'insert'
