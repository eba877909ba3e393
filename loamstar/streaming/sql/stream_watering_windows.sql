WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 12 HOURS, created_at) AS window_start,
        window_start + INTERVAL 12 HOURS AS window_end
    FROM distinct_waterings
    WHERE created_at IS NOT NULL
)
SELECT window_start, window_end, plant_category_id, count(*) AS waterings,
    count(*) FILTER (updated_at >= window_end) AS late_waterings
FROM windowed
GROUP BY ALL
