-- The snapshot without the accounts named by delete edits.
SELECT * FROM app_users
WHERE id NOT IN (SELECT user_id FROM user_edits WHERE action = 'delete' AND user_id IS NOT NULL)
