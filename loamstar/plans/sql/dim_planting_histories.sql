SELECT id AS planting_history_id, user_name, a.plant_name, plant_category, created_at, updated_at
FROM cleansed_user_plant_histories
JOIN named_activities a USING (id)
WHERE kind = 'planting'
