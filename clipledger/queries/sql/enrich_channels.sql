SELECT * FROM (${fresh_channels}) ANTI JOIN channels USING (channel_id)
