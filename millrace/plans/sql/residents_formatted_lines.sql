-- One sentence per resident; NULL values inserted as empty text.
SELECT coalesce(name, '') || ' is ' || coalesce(age, '') || ' years old and lives in ' || coalesce(city, '') || '.' AS line
FROM residents
