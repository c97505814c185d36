-- Accounts whose id is requested by some edit.
SELECT * FROM app_users WHERE id IN (SELECT user_id FROM user_edits WHERE user_id IS NOT NULL)
