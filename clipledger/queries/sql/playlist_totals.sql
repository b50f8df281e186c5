WITH members AS (
    SELECT *
    FROM (SELECT playlist_id, video_id, count(*) AS entries FROM (${playlist_videos}) GROUP BY ALL)
    LEFT JOIN (${unique_videos}) USING (video_id)
),
languages AS (
    SELECT playlist_id, audio_language AS main_language
    FROM members
    WHERE audio_language NOT IN ('', 'Unknown')
    GROUP BY playlist_id, audio_language
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY count(*) DESC, audio_language) = 1
)
SELECT playlist_id, sum(entries)::BIGINT AS entry_count, count(*) AS video_count, count(batch_id) AS stored_videos,
       coalesce(sum(length_seconds), 0) / 3600 AS total_hours, coalesce(sum(views), 0)::BIGINT AS total_views,
       main_language
FROM members LEFT JOIN languages USING (playlist_id)
GROUP BY playlist_id, main_language
