SELECT rows_after AS video_count, channel_count, total_hours FROM (${dedup_audit}) WHERE scope = 'all'
