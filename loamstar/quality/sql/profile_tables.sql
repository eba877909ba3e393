SELECT table_name, column_name, column_number - 1 AS column_number,
    CASE
        WHEN data_type = 'TIMESTAMP' OR column_name = 'last_watered_at' THEN 'timestamp_ntz'
        WHEN data_type = 'VARCHAR' THEN 'string'
        ELSE 'bigint'
    END AS data_type,
    count(cell.table_name) AS row_count, count(value) AS non_null_count
FROM source_columns LEFT JOIN extracted_cells cell USING (table_name, column_name)
GROUP BY ALL
