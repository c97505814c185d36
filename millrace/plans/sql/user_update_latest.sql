-- The snapshot with the latest update per account applied (NULLs included).
WITH latest AS (
  SELECT user_id, arg_max({'name': name, 'email': email}, (edited_at, edit_id)) AS v
  FROM user_edits WHERE action = 'update' AND user_id IS NOT NULL GROUP BY user_id
)
SELECT u.id, CASE WHEN l.user_id IS NOT NULL THEN l.v.name ELSE u.name END AS name,
       CASE WHEN l.user_id IS NOT NULL THEN l.v.email ELSE u.email END AS email, u.created_at
FROM app_users u LEFT JOIN latest l ON u.id = l.user_id
