-- The table user_plant_histories cleansed once and then typed.
SELECT DISTINCT
    id,
    coalesce(user_id, 0) AS user_id,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.plant_name) AS plant_name,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.plant_category) AS plant_category,
    coalesce(created_at, TIMESTAMP '2024-07-01') AS created_at,
    coalesce(updated_at, TIMESTAMP '2024-07-01') AS updated_at
FROM user_plant_histories t
