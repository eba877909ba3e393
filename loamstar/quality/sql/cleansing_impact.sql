SELECT table_name, column_name,
    count(cell.table_name) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (value = '') AS empty_values,
    count(*) FILTER (once != value) AS changed_first,
    count(*) FILTER (once = '' AND value != '') AS emptied_first,
    count(*) FILTER (twice != once) AS changed_second,
    coalesce(sum(length(value) - length(twice)), 0)::BIGINT AS chars_removed
FROM source_columns
LEFT JOIN source_cells cell USING (table_name, column_name)
LEFT JOIN text_forms ON raw = value
WHERE data_type = 'VARCHAR'
GROUP BY ALL
