SELECT * FROM (${expand_urls}) ANTI JOIN videos USING (video_id)
