-- The records of all readable handed-in files, by column.
WITH named AS (
    SELECT *, [nullif(cells[list_position(header, name)], '') FOR name IN [
        'Video ID', 'Title', 'Channel ID', 'Author', 'Description', 'Category', 'Topics', 'Length (Seconds)',
        'Published', 'Audio Language', 'Views', 'Tags'
    ]] AS c
    FROM (${file_records})
    WHERE status = 'ok' AND record_no > 0
)
SELECT path, record_no - 1 AS row_seq, c[1] AS video_id, c[2] AS title, c[3] AS channel_id, c[4] AS author,
       c[5] AS description, c[6] AS category, c[7] AS topics,
       try_cast(regexp_extract(c[8], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS length_seconds, c[9] AS published,
       c[10] AS audio_language, try_cast(regexp_extract(c[11], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS views,
       c[12] AS tags
FROM named
