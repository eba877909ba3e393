-- The table plant_reminders cleansed once and then typed.
SELECT DISTINCT
    id,
    coalesce(plant_id, 0) AS plant_id,
    coalesce(watering_frequency, 0) AS watering_frequency,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t."each") AS "each",
    coalesce(watering_amount, 0) AS watering_amount,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.unit) AS unit,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.watering_time) AS watering_time,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.weather_condition) AS weather_condition,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.condition_description) AS condition_description,
    coalesce(created_at, TIMESTAMP '2024-07-01') AS created_at,
    coalesce(updated_at, TIMESTAMP '2024-07-01') AS updated_at
FROM plant_reminders t
