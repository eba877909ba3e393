-- Every value of every source table as text.
WITH source_rows AS (
    SELECT 'users' AS table_name, to_json(t) AS cells FROM users t
    UNION ALL SELECT 'plants', to_json(t) FROM plants t
    UNION ALL SELECT 'plant_categories', to_json(t) FROM plant_categories t
    UNION ALL SELECT 'plant_instruction_categories', to_json(t) FROM plant_instruction_categories t
    UNION ALL SELECT 'plant_reminders', to_json(t) FROM plant_reminders t
    UNION ALL SELECT 'plant_faqs', to_json(t) FROM plant_faqs t
    UNION ALL SELECT 'plant_instructions', to_json(t) FROM plant_instructions t
    UNION ALL SELECT 'plant_characteristics', to_json(t) FROM plant_characteristics t
    UNION ALL SELECT 'user_plants', to_json(t) FROM user_plants t
    UNION ALL SELECT 'user_plant_histories', to_json(t) FROM user_plant_histories t
    UNION ALL SELECT 'watering_histories', to_json(t) FROM watering_histories t
    UNION ALL SELECT 'customize_watering_reminders', to_json(t) FROM customize_watering_reminders t
)
SELECT table_name, column_name, cells ->> column_name AS value
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM source_rows)
