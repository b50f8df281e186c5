WITH sets AS (
    SELECT channel_id,
           list_sort([t FOR t IN list_distinct(flatten(list(tags))) IF t <> '']) AS tag_set,
           list_sort([t FOR t IN list_distinct(flatten(list(topics))) IF t <> '']) AS topic_set
    FROM videos
    WHERE channel_id <> ''
    GROUP BY channel_id
)
SELECT channel_id, array_to_string(tag_set, ', ') AS tags, len(tag_set) AS tag_count,
       array_to_string(topic_set, ', ') AS topics, len(topic_set) AS topic_count
FROM sets
