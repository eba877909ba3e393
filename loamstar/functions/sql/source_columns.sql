-- Every column of every source table, numbered from 1.
SELECT table_name, column_name, ordinal_position::BIGINT AS column_number, data_type
FROM information_schema.columns
WHERE table_name IN (
    'users', 'plants', 'plant_categories', 'plant_instruction_categories', 'plant_reminders',
    'plant_faqs', 'plant_instructions', 'plant_characteristics', 'user_plants',
    'user_plant_histories', 'watering_histories', 'customize_watering_reminders'
)
