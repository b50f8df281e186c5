WITH grouped AS (SELECT '' AS section, unnest(topics) AS name, length_seconds, views FROM videos)
SELECT name AS topic, * EXCLUDE (section, name) FROM (${group_figures}) WHERE name <> ''
