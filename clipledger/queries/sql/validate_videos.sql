SELECT batch_id, row_seq, video_id, concat_ws(',',
    if(regexp_full_match(video_id, '[A-Za-z0-9_-]+'), NULL, 'video_id'),
    if(channel_id <> '', NULL, 'channel_id'),
    if(category = 'Unknown' OR category IN (SELECT category FROM categories), NULL, 'category'),
    if(length_seconds >= 0, NULL, 'length_seconds'),
    if(published_at IS NOT NULL, NULL, 'published_at'),
    if(audio_language <> '', NULL, 'audio_language'),
    if(views >= 0, NULL, 'views')
) AS problems
FROM videos
WHERE problems <> ''
