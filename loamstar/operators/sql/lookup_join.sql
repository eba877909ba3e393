SELECT w.*, u.name AS user_name, p.name AS plant_name
FROM watering_histories w
LEFT JOIN users u ON u.id = w.user_id
LEFT JOIN plants p ON p.id = w.plant_id
