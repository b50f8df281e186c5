WITH uses AS (SELECT *, count(*) OVER (PARTITION BY tag) AS videos FROM (${folded_tags}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_videos, a.videos AS a_videos, b.videos AS b_videos,
       count(*) * (SELECT count(DISTINCT video_id) FROM uses) / (a.videos * b.videos) AS lift
FROM uses a JOIN uses b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.videos, b.videos
HAVING count(*) >= 5
