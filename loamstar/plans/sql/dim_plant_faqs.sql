SELECT * EXCLUDE (plant_id) RENAME (id AS plant_faqs_id) FROM cleansed_plant_faqs
