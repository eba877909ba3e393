WITH plantings AS (
    SELECT id, user_id, canonical, created_at
    FROM user_plant_histories JOIN text_forms ON raw = plant_name
    WHERE canonical != ''
)
SELECT w.id AS watering_history_id, p.id AS planting_history_id, p.created_at AS planted_at,
    date_diff('microsecond', p.created_at, w.created_at) // 86400000000 AS age_days
FROM watering_histories w
LEFT JOIN canonical_name n ON n.id = w.plant_id
LEFT JOIN plantings p ON p.user_id = w.user_id AND p.canonical = n.plant_name AND p.created_at <= w.created_at
QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY p.created_at DESC, p.id DESC) = 1
