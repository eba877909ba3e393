SELECT table_name, row_count, blank_cells AS null_cells, distinct_keys FROM model_contents
