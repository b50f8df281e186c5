-- The records of the readable CSV files directly in the live folder.
SELECT * FROM (${file_rows}) WHERE regexp_full_match(path, 'metadata/[^/]*\.csv')
