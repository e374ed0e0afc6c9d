-- Encounters changed after the mark 2024-06-30 00:05:00.
SELECT * FROM encounters WHERE updated_at > TIMESTAMP '2024-06-30 00:05:00'
