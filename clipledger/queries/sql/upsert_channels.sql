WITH fresh AS (${fresh_channels})
SELECT *, if(channel_id IN (SELECT channel_id FROM channels), 'replaced', 'inserted') AS action FROM fresh
UNION ALL
SELECT *, 'kept' FROM (${stored_channels}) ANTI JOIN fresh USING (channel_id)
