SELECT request_key AS channel_id, page_no, pos, video_id FROM (${listing_entries}) WHERE endpoint = 'search_videos'
