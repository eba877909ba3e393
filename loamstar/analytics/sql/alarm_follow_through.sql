WITH alarms AS (
    SELECT DISTINCT *, MAP {'d': 1, 'w': 7, 'm': 30}[lower(ltrim("type", ' ')[1])] AS period
    FROM customize_watering_reminders
    WHERE recurring = 1 AND user_id IS NOT NULL AND plant_id IS NOT NULL AND created_at IS NOT NULL
        AND regexp_full_match("time", '([01]\d|2[0-3]):[0-5]\d') AND period IS NOT NULL
), scheduled AS (
    SELECT *,
        unnest(range(created_at::DATE + try_cast("time" AS TIME), TIMESTAMP '2024-07-01', to_days(period))) AS ring
    FROM alarms
), answered AS (
    SELECT r.id, ring, count(w.id) > 0 AS followed
    FROM scheduled r
    LEFT JOIN watering_histories w
        ON w.user_id = r.user_id AND w.plant_id = r.plant_id
        AND w.created_at >= ring AND w.created_at < ring + INTERVAL 2 HOURS
    WHERE ring >= r.created_at
    GROUP BY r.id, ring
)
SELECT id AS reminder_id, user_id, plant_id, period::BIGINT AS period_days, count(ring) AS rings,
    count(*) FILTER (followed) AS followed
FROM alarms LEFT JOIN answered USING (id)
GROUP BY ALL
