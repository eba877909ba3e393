SELECT * EXCLUDE (plant_id) RENAME (id AS watering_reminders_id) FROM cleansed_plant_reminders
