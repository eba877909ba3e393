WITH paused AS (
    SELECT *,
        created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTES AS opens
    FROM distinct_waterings
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS number FROM paused
)
SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS waterings,
    count(DISTINCT plant_id) AS plants
FROM numbered
GROUP BY user_id, number
