SELECT DISTINCT o.id AS my_plant_id, o.created_at AS added_at, w.id AS watering_history_id,
    w.created_at AS watered_at, user_id, plant_id
FROM user_plants o JOIN watering_histories w USING (user_id, plant_id)
WHERE w.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 48 HOURS
