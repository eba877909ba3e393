WITH events AS (
    SELECT 'signup' AS kind, id, NULL AS gardener, created_at FROM users
    UNION SELECT 'planting', id, NULL, created_at FROM user_plant_histories
    UNION SELECT 'watering', id, user_id, created_at FROM watering_histories
), daily AS (
    SELECT created_at::DATE AS activity_date,
        count(*) FILTER (kind = 'signup') AS signups,
        count(*) FILTER (kind = 'planting') AS plantings,
        count(*) FILTER (kind = 'watering') AS waterings,
        count(DISTINCT gardener) AS gardeners
    FROM events
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    sum(waterings) OVER (ORDER BY activity_date RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS waterings_7d_avg,
    (sum(waterings) OVER (ORDER BY activity_date))::BIGINT AS waterings_to_date
FROM daily
