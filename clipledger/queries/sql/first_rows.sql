-- The first stored row of each video id; all null ids count as one.
SELECT * FROM videos
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY batch_id, row_seq) = 1
