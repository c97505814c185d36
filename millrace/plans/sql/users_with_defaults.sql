SELECT id::VARCHAR AS id, name, 0::INTEGER AS age, email, '' AS address
FROM app_users WHERE name IS NOT NULL AND email IS NOT NULL
