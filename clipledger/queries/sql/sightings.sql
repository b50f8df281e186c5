-- The lookup items that have an id.
SELECT * FROM (${lookup_items}) WHERE video_id IS NOT NULL
