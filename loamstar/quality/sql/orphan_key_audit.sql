WITH parents(column_name, parent_table) AS (
    VALUES
        ('user_id', 'users'),
        ('plant_id', 'plants'),
        ('plant_category_id', 'plant_categories'),
        ('instruction_category_id', 'plant_instruction_categories'),
        ('my_plant_id', 'user_plants')
), ids AS (
    SELECT DISTINCT table_name AS parent_table, value, true AS known FROM source_cells WHERE column_name = 'id'
)
SELECT table_name AS child_table, column_name, parent_table,
    count(cell.table_name) AS child_rows,
    count(cell.table_name) - count(value) AS null_rows,
    count(value) FILTER (known IS NULL) AS orphan_rows,
    count(DISTINCT value) FILTER (known IS NULL) AS orphan_keys
FROM source_columns
JOIN parents USING (column_name)
LEFT JOIN source_cells cell USING (table_name, column_name)
LEFT JOIN ids USING (parent_table, value)
GROUP BY ALL
