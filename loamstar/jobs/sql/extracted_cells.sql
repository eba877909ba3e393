-- Every value of every table, once cleansed and typed, as text.
WITH extracted_rows AS (
    SELECT 'users' AS table_name, to_json(t) AS cells FROM extracted_users t
    UNION ALL SELECT 'plants', to_json(t) FROM extracted_plants t
    UNION ALL SELECT 'plant_categories', to_json(t) FROM extracted_plant_categories t
    UNION ALL SELECT 'plant_instruction_categories', to_json(t) FROM extracted_plant_instruction_categories t
    UNION ALL SELECT 'plant_reminders', to_json(t) FROM extracted_plant_reminders t
    UNION ALL SELECT 'plant_faqs', to_json(t) FROM extracted_plant_faqs t
    UNION ALL SELECT 'plant_instructions', to_json(t) FROM extracted_plant_instructions t
    UNION ALL SELECT 'plant_characteristics', to_json(t) FROM extracted_plant_characteristics t
    UNION ALL SELECT 'user_plants', to_json(t) FROM extracted_user_plants t
    UNION ALL SELECT 'user_plant_histories', to_json(t) FROM extracted_user_plant_histories t
    UNION ALL SELECT 'watering_histories', to_json(t) FROM extracted_watering_histories t
    UNION ALL SELECT 'customize_watering_reminders', to_json(t) FROM extracted_customize_watering_reminders t
)
SELECT table_name, column_name, cells ->> column_name AS value
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM extracted_rows)
