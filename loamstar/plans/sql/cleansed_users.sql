-- The table users as the models see it.
SELECT DISTINCT
    id,
    (SELECT modelled FROM text_forms WHERE raw IS NOT DISTINCT FROM t.name) AS name,
    (SELECT modelled FROM text_forms WHERE raw IS NOT DISTINCT FROM t.email) AS email,
    (SELECT modelled FROM text_forms WHERE raw IS NOT DISTINCT FROM t.password) AS password,
    coalesce(is_active, 0) AS is_active,
    (SELECT modelled FROM text_forms WHERE raw IS NOT DISTINCT FROM t.otp) AS otp,
    (SELECT modelled FROM text_forms WHERE raw IS NOT DISTINCT FROM t.url_image) AS url_image,
    coalesce(created_at, TIMESTAMP '2024-07-01') AS created_at,
    coalesce(updated_at, TIMESTAMP '2024-07-01') AS updated_at,
    (SELECT modelled FROM text_forms WHERE raw IS NOT DISTINCT FROM t.fcm_token) AS fcm_token
FROM users t
