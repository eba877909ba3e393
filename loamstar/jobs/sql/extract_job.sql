WITH staged AS (
    SELECT table_name, row_count AS source_rows,
        count(*) FILTER (column_name = 'id') AS staged_rows,
        count(column_name) FILTER (coalesce(value, '') = '') AS null_cells
    FROM row_count LEFT JOIN extracted_cells USING (table_name)
    GROUP BY ALL
)
SELECT 'dim_' || table_name AS table_name, source_rows, source_rows - staged_rows AS duplicate_rows,
    staged_rows, null_cells
FROM staged
