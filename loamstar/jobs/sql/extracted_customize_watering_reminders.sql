-- The table customize_watering_reminders cleansed once and then typed.
SELECT DISTINCT
    id,
    coalesce(my_plant_id, 0) AS my_plant_id,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t."time") AS "time",
    coalesce(recurring, 0) AS recurring,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t."type") AS "type",
    coalesce(created_at, TIMESTAMP '2024-07-01') AS created_at,
    coalesce(updated_at, TIMESTAMP '2024-07-01') AS updated_at,
    coalesce(user_id, 0) AS user_id,
    coalesce(plant_id, 0) AS plant_id
FROM customize_watering_reminders t
