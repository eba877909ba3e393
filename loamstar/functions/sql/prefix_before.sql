SELECT id, regexp_extract(weather_condition, '^[^,]*') AS first_condition FROM plant_reminders
