SELECT w.id AS watering_history_id, user_name, plant_name, w.created_at, w.updated_at
FROM cleansed_watering_histories w
LEFT JOIN dim_users USING (user_id)
LEFT JOIN dim_plants USING (plant_id)
