WITH RECURSIVE links AS (${channel_links}),
reached(channel_id, hops, via_channel_id) USING KEY (channel_id) AS (
    SELECT DISTINCT unnest(regexp_extract_all(url, '/channel/([A-Za-z0-9_-]+)', 1)), 0, NULL::VARCHAR
    FROM source_urls
    UNION ALL
    SELECT target, min(hops) + 1, min(source)
    FROM reached JOIN links ON source = channel_id
    WHERE target NOT IN (SELECT channel_id FROM recurring.reached)
    GROUP BY target
)
SELECT *, EXISTS (FROM videos v WHERE v.channel_id = reached.channel_id) AS in_catalog FROM reached
