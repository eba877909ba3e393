SELECT DISTINCT plant_id, r.id AS watering_reminders_id, i.id AS plant_instruction_id, c.id AS plant_characteristic_id
FROM plant_reminders r
JOIN plant_instructions i USING (plant_id)
JOIN plant_characteristics c USING (plant_id)
