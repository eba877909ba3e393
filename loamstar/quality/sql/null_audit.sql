SELECT table_name, column_name,
    count(cell.table_name) FILTER (value IS NULL OR data_type = 'DOUBLE' AND lower(value) = 'nan') AS missing_count,
    missing_count > 0 AS has_missing
FROM source_columns LEFT JOIN source_cells cell USING (table_name, column_name)
GROUP BY table_name, column_name
