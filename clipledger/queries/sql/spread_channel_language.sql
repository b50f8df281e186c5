WITH RECURSIVE links AS (${channel_links}),
neighbours AS (SELECT source, target FROM links UNION SELECT target, source FROM links),
declared AS (
    SELECT channel_id, split_part(lower(trim(audio_language, ' ')), '-', 1) AS language, count(*) AS votes
    FROM videos
    WHERE channel_id <> '' AND language NOT IN ('', 'unknown')
    GROUP BY ALL
),
labelled(channel_id, language, round_no) USING KEY (channel_id) AS (
    SELECT channel_id, first(language ORDER BY votes DESC, language), 0 FROM declared GROUP BY channel_id
    UNION ALL
    SELECT target, first(language ORDER BY votes DESC, language), max(wave) + 1
    FROM (
        SELECT target, language, count(*) AS votes, max(round_no) AS wave
        FROM recurring.labelled JOIN neighbours ON source = channel_id
        WHERE target NOT IN (SELECT channel_id FROM recurring.labelled) AND EXISTS (FROM labelled)
        GROUP BY ALL
    )
    GROUP BY target
)
SELECT *
FROM (SELECT channel_id FROM videos WHERE channel_id <> '' UNION SELECT target FROM links)
LEFT JOIN labelled USING (channel_id)
