SELECT * EXCLUDE (plant_id) RENAME (id AS plant_characteristic_id) FROM cleansed_plant_characteristics
