-- Every account with its compact JSON object.
SELECT id, CAST(json_object('id', id, 'name', name, 'email', email) AS VARCHAR) AS json FROM app_users
