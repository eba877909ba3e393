WITH fact_keys(fact_name, key_column) AS (
    VALUES
        ('fact_user_activities', 'my_plant_id'),
        ('fact_user_activities', 'planting_history_id'),
        ('fact_user_activities', 'watering_history_id'),
        ('fact_plants_data', 'plant_id'),
        ('fact_plants_data', 'plant_faqs_id'),
        ('fact_plants_data', 'plant_characteristic_id'),
        ('fact_plants_data', 'plant_instruction_id'),
        ('fact_plants_data', 'watering_reminders_id')
), used(key_column, id) AS (
    SELECT 'my_plant_id', my_plant_id FROM fact_user_activities
    UNION ALL SELECT 'planting_history_id', planting_history_id FROM fact_user_activities
    UNION ALL SELECT 'watering_history_id', watering_history_id FROM fact_user_activities
    UNION ALL SELECT 'plant_id', plant_id FROM fact_plants_data
    UNION ALL SELECT 'plant_faqs_id', plant_faqs_id FROM fact_plants_data
    UNION ALL SELECT 'plant_characteristic_id', plant_characteristic_id FROM fact_plants_data
    UNION ALL SELECT 'plant_instruction_id', plant_instruction_id FROM fact_plants_data
    UNION ALL SELECT 'watering_reminders_id', watering_reminders_id FROM fact_plants_data
), listed(key_column, id) AS (
    SELECT 'my_plant_id', my_plant_id FROM dim_my_plants
    UNION ALL SELECT 'planting_history_id', planting_history_id FROM dim_planting_histories
    UNION ALL SELECT 'watering_history_id', watering_history_id FROM dim_watering_histories
    UNION ALL SELECT 'plant_id', plant_id FROM dim_plants
    UNION ALL SELECT 'plant_faqs_id', plant_faqs_id FROM dim_plant_faqs
    UNION ALL SELECT 'plant_characteristic_id', plant_characteristic_id FROM dim_plant_characteristics
    UNION ALL SELECT 'plant_instruction_id', plant_instruction_id FROM dim_plant_instructions
    UNION ALL SELECT 'watering_reminders_id', watering_reminders_id FROM dim_watering_reminders
), compared AS (
    SELECT key_column, used.id AS used_id, known.id AS listed_id
    FROM used FULL JOIN (SELECT DISTINCT * FROM listed) known USING (key_column, id)
)
SELECT fact_name, key_column,
    count(used_id) AS fact_rows,
    count(*) FILTER (used_id = -1) AS unknown_rows,
    count(DISTINCT nullif(used_id, -1)) AS used_keys,
    count(DISTINCT nullif(used_id, -1)) FILTER (listed_id IS NULL) AS dangling_keys,
    count(DISTINCT listed_id) FILTER (nullif(used_id, -1) IS NULL) AS unused_keys
FROM fact_keys LEFT JOIN compared USING (key_column)
GROUP BY ALL
