WITH grouped AS (SELECT '' AS section, audio_language AS name, * FROM videos WHERE audio_language <> '')
SELECT name AS audio_language, * EXCLUDE (section, name) FROM (${group_figures})
