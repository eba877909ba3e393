WITH ids(table_name, copies, versions) AS (
    SELECT 'users', count(*), count(DISTINCT t)
        FROM users t GROUP BY id
    UNION ALL SELECT 'plants', count(*), count(DISTINCT t)
        FROM plants t GROUP BY id
    UNION ALL SELECT 'plant_categories', count(*), count(DISTINCT t)
        FROM plant_categories t GROUP BY id
    UNION ALL SELECT 'plant_instruction_categories', count(*), count(DISTINCT t)
        FROM plant_instruction_categories t GROUP BY id
    UNION ALL SELECT 'plant_reminders', count(*), count(DISTINCT t)
        FROM plant_reminders t GROUP BY id
    UNION ALL SELECT 'plant_faqs', count(*), count(DISTINCT t)
        FROM plant_faqs t GROUP BY id
    UNION ALL SELECT 'plant_instructions', count(*), count(DISTINCT t)
        FROM plant_instructions t GROUP BY id
    UNION ALL SELECT 'plant_characteristics', count(*), count(DISTINCT t)
        FROM plant_characteristics t GROUP BY id
    UNION ALL SELECT 'user_plants', count(*), count(DISTINCT t)
        FROM user_plants t GROUP BY id
    UNION ALL SELECT 'user_plant_histories', count(*), count(DISTINCT t)
        FROM user_plant_histories t GROUP BY id
    UNION ALL SELECT 'watering_histories', count(*), count(DISTINCT t)
        FROM watering_histories t GROUP BY id
    UNION ALL SELECT 'customize_watering_reminders', count(*), count(DISTINCT t)
        FROM customize_watering_reminders t GROUP BY id
)
SELECT table_name, row_count, coalesce(sum(copies - versions), 0)::BIGINT AS duplicate_rows,
    count(versions) AS distinct_ids, count(*) FILTER (versions > 1) AS conflicting_ids
FROM row_count LEFT JOIN ids USING (table_name)
GROUP BY ALL
