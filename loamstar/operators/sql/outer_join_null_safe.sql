SELECT coalesce(o.user_id, a.user_id) AS user_id, coalesce(o.plant_id, a.plant_id) AS plant_id,
    o.id AS owned_plant_id, a.id AS reminder_id
FROM user_plants o
FULL JOIN customize_watering_reminders a
    ON o.user_id IS NOT DISTINCT FROM a.user_id AND o.plant_id IS NOT DISTINCT FROM a.plant_id
