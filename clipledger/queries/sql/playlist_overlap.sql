WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS size
    FROM (SELECT DISTINCT playlist_id, video_id FROM (${playlist_videos}))
)
SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, a.size AS videos_a, b.size AS videos_b,
       count(*) AS shared_videos, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.video_id = b.video_id AND a.playlist_id < b.playlist_id
GROUP BY a.playlist_id, b.playlist_id, a.size, b.size
HAVING jaccard >= 0.5
