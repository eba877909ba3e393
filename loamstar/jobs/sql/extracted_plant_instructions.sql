-- The table plant_instructions cleansed once and then typed.
SELECT DISTINCT
    id,
    coalesce(plant_id, 0) AS plant_id,
    coalesce(step_number, 0) AS step_number,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.step_title) AS step_title,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.step_description) AS step_description,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.step_image_url) AS step_image_url,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.additional_tips) AS additional_tips,
    coalesce(created_at, TIMESTAMP '2024-07-01') AS created_at,
    coalesce(updated_at, TIMESTAMP '2024-07-01') AS updated_at,
    coalesce(instruction_category_id, 0) AS instruction_category_id
FROM plant_instructions t
