SELECT video_id, min(line_id) AS first_line_id, count(*) AS mentions FROM (${new_video_ids}) GROUP BY video_id
