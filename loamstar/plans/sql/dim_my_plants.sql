SELECT o.id AS my_plant_id, user_name, plant_name, o.created_at, o.updated_at, last_watered_at
FROM cleansed_user_plants o
LEFT JOIN dim_users USING (user_id)
LEFT JOIN dim_plants USING (plant_id)
