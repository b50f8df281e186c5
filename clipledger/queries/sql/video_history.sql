WITH kept AS (
    SELECT video_id, fetched_at,
           item ->> ['$.snippet.title', '$.snippet.categoryId', '$.snippet.defaultAudioLanguage'] AS state
    FROM (${sightings})
    WHERE json_type(item, '$.snippet') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY video_id, fetched_at ORDER BY response_id DESC, pos DESC) = 1
),
changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY video_id ORDER BY fetched_at) AS changed FROM kept
),
numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY video_id ORDER BY fetched_at))::INT AS version_no FROM changes
)
SELECT video_id, version_no, state[1] AS title, state[2] AS category_id, state[3] AS audio_language,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY video_id ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY video_id, version_no, state
