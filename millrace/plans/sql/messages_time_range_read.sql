-- Messages whose time falls in [2024-06-10, 2024-06-12).
SELECT * FROM topic_messages
WHERE "timestamp" >= TIMESTAMPTZ '2024-06-10 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-06-12 00:00:00+00'
