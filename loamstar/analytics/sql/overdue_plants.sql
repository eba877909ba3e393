WITH schedules AS (
    SELECT plant_id,
        MAP {'d': 24, 'w': 168, 'm': 720}[lower(ltrim("each", ' ')[1])] / watering_frequency AS interval_hours
    FROM plant_reminders
    WHERE watering_frequency > 0 AND interval_hours IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY id DESC) = 1
), added AS (
    SELECT user_id, plant_id, min(created_at) AS added_at FROM user_plants WHERE user_id IS NOT NULL GROUP BY ALL
), watered AS (
    SELECT user_id, plant_id, max(created_at) AS watered_at FROM watering_histories GROUP BY ALL
)
SELECT user_id, plant_id, coalesce(watered_at, added_at) AS last_care_at, watered_at IS NULL AS never_watered,
    interval_hours, date_diff('microsecond', last_care_at, TIMESTAMP '2024-07-01') / 3600000000 AS dry_hours
FROM added
JOIN schedules USING (plant_id)
LEFT JOIN watered USING (user_id, plant_id)
WHERE dry_hours > interval_hours
