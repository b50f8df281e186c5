WITH files AS (
    SELECT path, if(regexp_full_match(path, 'metadata/[^/]*\.csv'), status, 'ignored') AS status, header,
           count(*) - 1 AS records, count(*) FILTER (len(cells) < len(header)) AS short
    FROM (${file_records})
    GROUP BY ALL
)
SELECT path, status, if(status = 'ok', records, NULL) AS record_count, if(status = 'ok', short, NULL) AS short_records,
       if(status = 'ok', array_to_string([name FOR name IN [
           'Video ID', 'Title', 'Channel ID', 'Author', 'Description', 'Category', 'Topics', 'Length (Seconds)',
           'Published', 'Audio Language', 'Views', 'Tags'
       ] IF NOT list_contains(header, name)], ', '), NULL) AS missing_columns,
       status = 'ok' AND list_contains(header, 'Audio Language') AS in_report
FROM files
