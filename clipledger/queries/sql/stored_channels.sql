-- The channel table with its lists as text.
SELECT * REPLACE (
    array_to_string([t FOR t IN tags IF t IS NOT NULL], ', ') AS tags,
    array_to_string([t FOR t IN topics IF t IS NOT NULL], ', ') AS topics
)
FROM channels
