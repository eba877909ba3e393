-- The table user_plants as the models see it.
SELECT DISTINCT
    id,
    coalesce(user_id, 0) AS user_id,
    coalesce(plant_id, 0) AS plant_id,
    coalesce(created_at, TIMESTAMP '2024-07-01') AS created_at,
    coalesce(updated_at, TIMESTAMP '2024-07-01') AS updated_at,
    (SELECT as_time FROM text_forms WHERE raw IS NOT DISTINCT FROM t.last_watered_at) AS last_watered_at,
    (SELECT modelled FROM text_forms WHERE raw IS NOT DISTINCT FROM t.customize_name) AS customize_name,
    coalesce(instruction_category1, 0) AS instruction_category1,
    coalesce(instruction_category2, 0) AS instruction_category2,
    coalesce(instruction_category3, 0) AS instruction_category3,
    coalesce(instruction_category4, 0) AS instruction_category4
FROM user_plants t
