SELECT id AS user_id,
    (SELECT count(DISTINCT id) FROM user_plants WHERE user_id = u.id) AS owned_plants,
    (SELECT count(DISTINCT id) FROM user_plant_histories WHERE user_id = u.id) AS plantings,
    (SELECT count(DISTINCT id) FROM watering_histories WHERE user_id = u.id) AS waterings,
    (SELECT count(DISTINCT id) FROM customize_watering_reminders WHERE user_id = u.id) AS alarms,
    (SELECT min(created_at) FROM watering_histories WHERE user_id = u.id) AS first_watered_at,
    (SELECT max(created_at) FROM watering_histories WHERE user_id = u.id) AS last_watered_at,
    (
        SELECT plant_id FROM watering_histories
        WHERE user_id = u.id AND plant_id IS NOT NULL
        GROUP BY plant_id
        ORDER BY count(DISTINCT id) DESC, plant_id
        LIMIT 1
    ) AS top_plant_id
FROM users u
