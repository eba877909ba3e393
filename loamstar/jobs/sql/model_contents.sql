-- Per model, its columns, rows, null or empty values, and distinct values of its first column.
WITH models(table_name, column_count) AS (
    VALUES
        ('dim_users', 10),
        ('dim_my_plants', 6),
        ('dim_planting_histories', 6),
        ('dim_watering_histories', 5),
        ('dim_customize_watering_reminders', 9),
        ('dim_plants', 12),
        ('dim_watering_reminders', 10),
        ('dim_plant_faqs', 5),
        ('dim_plant_instructions', 9),
        ('dim_plant_characteristics', 6),
        ('fact_user_activities', 6),
        ('fact_plants_data', 6)
), model_rows AS (
    SELECT 'dim_users' AS table_name, to_json(t) AS cells FROM dim_users t
    UNION ALL SELECT 'dim_my_plants', to_json(t) FROM dim_my_plants t
    UNION ALL SELECT 'dim_planting_histories', to_json(t) FROM dim_planting_histories t
    UNION ALL SELECT 'dim_watering_histories', to_json(t) FROM dim_watering_histories t
    UNION ALL SELECT 'dim_customize_watering_reminders', to_json(t) FROM dim_customize_watering_reminders t
    UNION ALL SELECT 'dim_plants', to_json(t) FROM dim_plants t
    UNION ALL SELECT 'dim_watering_reminders', to_json(t) FROM dim_watering_reminders t
    UNION ALL SELECT 'dim_plant_faqs', to_json(t) FROM dim_plant_faqs t
    UNION ALL SELECT 'dim_plant_instructions', to_json(t) FROM dim_plant_instructions t
    UNION ALL SELECT 'dim_plant_characteristics', to_json(t) FROM dim_plant_characteristics t
    UNION ALL SELECT 'fact_user_activities', to_json(t) FROM fact_user_activities t
    UNION ALL SELECT 'fact_plants_data', to_json(t) FROM fact_plants_data t
), listed AS (
    SELECT table_name, json_extract_string(cells, '$.*') AS cells FROM model_rows
)
SELECT table_name, column_count::BIGINT AS column_count, count(cells) AS row_count,
    coalesce(sum(len(list_filter(cells, lambda cell: coalesce(cell, '') = ''))), 0)::BIGINT AS blank_cells,
    count(DISTINCT cells[1]) AS distinct_keys
FROM models LEFT JOIN listed USING (table_name)
GROUP BY ALL
