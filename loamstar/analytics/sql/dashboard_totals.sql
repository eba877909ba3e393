SELECT
    (SELECT count(*) FROM users) AS user_count,
    (SELECT count(*) FROM users WHERE is_active = 1) AS active_users,
    (SELECT count(*) FROM plants) AS plant_count,
    (SELECT count(*) FROM plants WHERE is_toxic = 1) AS toxic_plants,
    user_plant_count, planting_count, watering_count,
    (SELECT count(*) FROM catalog_completeness WHERE in_fact) AS total_plants
FROM activity_totals
