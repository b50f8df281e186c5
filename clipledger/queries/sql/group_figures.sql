-- The report's figures for each section and name of a relation grouped(section, name, length_seconds, views).
SELECT section, name, sum_seconds, min_seconds, max_seconds, mean_seconds,
       labels[1] AS total_duration, labels[2] AS min_duration, labels[3] AS max_duration,
       labels[4] AS avg_duration, video_count, total_views
FROM (
    SELECT *, [CASE WHEN s < 1 THEN printf('%.2f milliseconds', s * 1000)
                    WHEN s < 60 THEN printf('%.2f seconds', s)
                    WHEN s < 3600 THEN printf('%.2f minutes', s / 60)
                    ELSE printf('%.2f hours', s / 3600) END
               FOR s IN [sum_seconds::DOUBLE, min_seconds, max_seconds, mean_seconds]] AS labels
    FROM (
        SELECT section, name, coalesce(sum(length_seconds), 0)::BIGINT AS sum_seconds,
               min(length_seconds) AS min_seconds, max(length_seconds) AS max_seconds,
               sum(length_seconds)::DOUBLE / count(length_seconds) AS mean_seconds,
               count(*) AS video_count, coalesce(sum(views), 0)::BIGINT AS total_views
        FROM grouped
        GROUP BY section, name
    )
)
