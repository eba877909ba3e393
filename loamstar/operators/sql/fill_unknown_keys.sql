SELECT id, coalesce(my_plant_id, -1) AS my_plant_id, coalesce(user_id, -1) AS user_id,
    coalesce(plant_id, -1) AS plant_id
FROM customize_watering_reminders
