-- The whole report on a relation reported that has the columns of videos.
WITH memberships AS (
    SELECT 'overall' AS section, '' AS name, length_seconds, views FROM reported
    UNION ALL SELECT 'language', audio_language, length_seconds, views FROM reported
    UNION ALL SELECT 'domain', category, length_seconds, views FROM reported
    UNION ALL SELECT 'topic', unnest(topics), length_seconds, views FROM reported
),
grouped AS (SELECT * FROM memberships WHERE section = 'overall' OR name <> ''),
counts AS (
    SELECT 'overall' AS section, count(DISTINCT nullif(channel_id, '')) AS unique_channels,
           count(*) FILTER (copies > 1) AS duplicate_entries,
           count(DISTINCT video_id) FILTER (copies > 1) AS duplicate_videos
    FROM (SELECT *, count(*) OVER (PARTITION BY video_id) AS copies FROM reported)
)
SELECT row_number() OVER (ORDER BY list_position(['overall', 'language', 'domain', 'topic'], section), name)
           AS position, *
FROM (${group_figures}) LEFT JOIN counts USING (section)
