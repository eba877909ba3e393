-- The table watering_histories cleansed once and then typed.
SELECT DISTINCT
    id,
    coalesce(plant_id, 0) AS plant_id,
    coalesce(user_id, 0) AS user_id,
    coalesce(created_at, TIMESTAMP '2024-07-01') AS created_at,
    coalesce(updated_at, TIMESTAMP '2024-07-01') AS updated_at
FROM watering_histories t
