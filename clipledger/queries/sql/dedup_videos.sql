SELECT * REPLACE (
    array_to_string([t FOR t IN topics IF t IS NOT NULL], ', ') AS topics,
    array_to_string([t FOR t IN tags IF t IS NOT NULL], ', ') AS tags
)
FROM (${first_rows})
