-- The distinct links from a channel to the other channels that its descriptions name.
SELECT DISTINCT source, target
FROM (
    SELECT channel_id AS source, unnest(regexp_extract_all(description, '/channel/([A-Za-z0-9_-]+)', 1)) AS target
    FROM videos
)
WHERE source <> '' AND source <> target
