WITH doses AS (
    SELECT plant_id, watering_amount / MAP {'l': 1, 'm': 1000}[lower(ltrim(unit, ' ')[1])] AS dose
    FROM plant_reminders
    WHERE dose > 0
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY id DESC) = 1
)
SELECT user_id, date_trunc('month', created_at)::DATE AS month_start, count(*) AS waterings,
    count(dose) AS measured_waterings, coalesce(sum(dose), 0) AS litres
FROM distinct_waterings LEFT JOIN doses USING (plant_id)
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
