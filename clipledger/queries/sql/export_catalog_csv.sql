SELECT nullif(video_id, '') AS video_id, nullif(title, '') AS title, nullif(channel_id, '') AS channel_id,
       nullif(author, '') AS author, nullif(description, '') AS description, nullif(category, '') AS category,
       nullif(array_to_string(topics, ', '), '') AS topics, length_seconds,
       strftime(make_timestamp(epoch_us(published_at)), '%Y-%m-%dT%H:%M:%SZ') AS published,
       nullif(audio_language, '') AS audio_language, views, nullif(array_to_string(tags, ', '), '') AS tags
FROM videos
