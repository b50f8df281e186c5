WITH grouped AS (SELECT '' AS section, category AS name, * FROM videos WHERE category <> '')
SELECT name AS category, * EXCLUDE (section, name) FROM (${group_figures})
