SELECT table_name, column_count, row_count, blank_cells FROM model_contents
