-- The first stored row of each video that has an id.
SELECT * FROM (${first_rows}) WHERE video_id IS NOT NULL
