-- The table plant_categories cleansed once and then typed.
SELECT DISTINCT
    id,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.name) AS name,
    (SELECT extracted FROM text_forms WHERE raw IS NOT DISTINCT FROM t.image_url) AS image_url,
    coalesce(created_at, TIMESTAMP '2024-07-01') AS created_at,
    coalesce(updated_at, TIMESTAMP '2024-07-01') AS updated_at
FROM plant_categories t
