-- The table plants cleansed once and then typed.
SELECT DISTINCT
    id,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.name) AS name,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.description) AS description,
    coalesce(is_toxic, 0) AS is_toxic,
    coalesce(harvest_duration, 0) AS harvest_duration,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.sunlight) AS sunlight,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.planting_time) AS planting_time,
    coalesce(plant_category_id, 0) AS plant_category_id,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.climate_condition) AS climate_condition,
    coalesce(plant_characteristic_id, 0) AS plant_characteristic_id,
    coalesce(created_at, TIMESTAMP '2024-07-01') AS created_at,
    coalesce(updated_at, TIMESTAMP '2024-07-01') AS updated_at,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.additional_tips) AS additional_tips
FROM plants t
