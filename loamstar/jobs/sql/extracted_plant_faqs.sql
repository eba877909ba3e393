-- The table plant_faqs cleansed once and then typed.
SELECT DISTINCT
    id,
    coalesce(plant_id, 0) AS plant_id,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.question) AS question,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.answer) AS answer,
    coalesce(created_at, TIMESTAMP '2024-07-01') AS created_at,
    coalesce(updated_at, TIMESTAMP '2024-07-01') AS updated_at
FROM plant_faqs t
