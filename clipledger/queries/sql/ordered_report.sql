WITH reported AS (SELECT * FROM videos)
SELECT * FROM (${report_rows})
