-- Every record of every handed-in file as a list of cells, with its file's header and status.
-- A file without records has one row with a null record_no.
WITH texts AS (
    SELECT path, regexp_replace(content, '^\x{FEFF}', '') || chr(10) AS text,
           '(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?|[^",\n][^,\n]*|)[,\n]' AS cell_and_end
    FROM catalog_files
),
tokens AS (
    SELECT path, unnest(found) AS token, unnest(range(len(found))) AS n
    FROM (SELECT path, regexp_extract_all(text, cell_and_end) AS found FROM texts)
),
cells AS (
    SELECT path, n, regexp_replace(token, '(,|\r?\n)$', '') AS cell,
           regexp_extract(cell, '(?s)^"((?:[^"]|"")*)"(.*)', ['inside', 'behind']) AS quoted,
           count(*) FILTER (ends_with(token, chr(10)))
               OVER (PARTITION BY path ORDER BY n ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS line_no
    FROM tokens
),
records AS (
    SELECT path, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS record_no,
           list(if(starts_with(cell, '"'), replace(quoted.inside, '""', '"') || quoted.behind, cell) ORDER BY n)
               AS cells
    FROM cells
    GROUP BY path, line_no
    HAVING list(cell) <> ['']
)
SELECT path, record_no, cells, arg_min([trim(c, ' ') FOR c IN cells], record_no) OVER file AS header,
       CASE WHEN NOT is_closed THEN 'open_quote' WHEN header IS NULL THEN 'empty'
            WHEN max(len(cells)) OVER file > len(header) THEN 'long_record' ELSE 'ok' END AS status
FROM (SELECT path, regexp_full_match(text, '(?:' || cell_and_end || ')*') AS is_closed FROM texts)
LEFT JOIN records USING (path)
WINDOW file AS (PARTITION BY path)
