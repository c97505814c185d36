-- The snapshot after applying inserts, updates and deletes in edit order.
WITH ins AS (
  SELECT (SELECT max(id) FROM app_users) + row_number() OVER (ORDER BY edited_at, edit_id) AS id, name, email,
         edited_at AS created_at, edited_at AS c_at, edit_id AS c_id
  FROM user_edits WHERE action = 'insert'
), acc AS (
  SELECT id, name, email, created_at, CAST(NULL AS TIMESTAMPTZ) AS c_at, CAST(NULL AS BIGINT) AS c_id FROM app_users
  UNION ALL SELECT * FROM ins
), alive AS (
  SELECT e.* FROM user_edits e JOIN acc a ON e.user_id = a.id
  WHERE e.action IN ('update', 'delete')
    AND (a.c_at IS NULL OR e.edited_at > a.c_at OR (e.edited_at = a.c_at AND e.edit_id > a.c_id))
), first_del AS (
  SELECT user_id, edited_at AS d_at, edit_id AS d_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY edited_at, edit_id) AS rn FROM alive WHERE action = 'delete'
  ) WHERE rn = 1
), upd AS (
  SELECT user_id, name, email FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.user_id ORDER BY a.edited_at DESC, a.edit_id DESC) AS rn
    FROM alive a LEFT JOIN first_del d ON a.user_id = d.user_id
    WHERE a.action = 'update'
      AND (d.d_at IS NULL OR a.edited_at < d.d_at OR (a.edited_at = d.d_at AND a.edit_id < d.d_id))
  ) WHERE rn = 1
)
SELECT acc.id, CASE WHEN u.user_id IS NOT NULL THEN u.name ELSE acc.name END AS name,
       CASE WHEN u.user_id IS NOT NULL THEN u.email ELSE acc.email END AS email, acc.created_at
FROM acc LEFT JOIN upd u ON acc.id = u.user_id
WHERE acc.id NOT IN (SELECT user_id FROM first_del)
