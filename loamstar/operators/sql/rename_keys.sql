SELECT * RENAME (id AS plant_id, name AS plant_name) FROM plants
