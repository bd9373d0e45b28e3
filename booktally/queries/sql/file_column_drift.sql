WITH
expected AS (SELECT unnest(['RSymbol', 'Quantity', 'Mark', 'CMark', 'pl']) AS column_name),
sound_lines AS (
    SELECT folder, line_no, header, fields
    FROM csv_lines JOIN files USING (file_id) WHERE kind = 'position' AND reason IS NULL
),
known_names AS (
    SELECT folder, unnest(header) AS column_name FROM sound_lines WHERE line_no = 0
    UNION SELECT folder, column_name FROM sound_lines, expected WHERE line_no = 0
)
SELECT folder, column_name, column_name IN (FROM expected) AS is_expected,
    count(*) FILTER (line_no = 0 AND place IS NOT NULL) AS files_with,
    count(*) FILTER (line_no = 0 AND place IS NULL) AS files_without,
    count(*) FILTER (line_no > 0 AND fields[place] IS NOT NULL) AS filled_cells,
    count(*) FILTER (line_no > 0 AND fields[place] IS NULL) AS null_cells
FROM (
    SELECT *, list_position(header, column_name) AS place
    FROM known_names JOIN sound_lines USING (folder) WHERE column_name IS NOT NULL
)
GROUP BY folder, column_name
