WITH firsts AS (
    SELECT *, '(?s)''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"' AS element
    FROM (${file_rows})
    WHERE path LIKE 'raw/%.csv' AND video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY path, row_seq) = 1
),
parsed AS (
    SELECT *, [
        if(regexp_full_match(cell, replace('\[(?:(?:E)(?:, (?:E))*)?\]', 'E', element)),
           [regexp_replace(e[2:-2], '\\([''"\\])', '\1', 'g') FOR e IN regexp_extract_all(cell, element)], NULL)
        FOR cell IN [coalesce(topics, '[]'), coalesce(tags, '[]')]
    ] AS lists
    FROM firsts
)
SELECT video_id, title, channel_id, coalesce(c.category, 'Unknown') AS category,
       coalesce(audio_language, 'Unknown') AS audio_language, length_seconds, views,
       coalesce(array_to_string(lists[1], ', '), '') AS topics, coalesce(array_to_string(lists[2], ', '), '') AS tags,
       coalesce(len(lists[2]), 0)::INT AS tag_count, lists[1] IS NULL OR lists[2] IS NULL AS bad_list
FROM parsed p LEFT JOIN categories c ON c.category_id = p.category
