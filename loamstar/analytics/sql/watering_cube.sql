WITH timed AS (
    SELECT *, date_trunc('month', created_at)::DATE AS month_start, hour(created_at) AS hour_of_day
    FROM distinct_waterings
)
SELECT grouping(plant_category_id, month_start, hour_of_day) AS rolled_up, plant_category_id, month_start,
    hour_of_day, count(*) AS waterings, count(DISTINCT user_id) AS gardeners
FROM timed
GROUP BY CUBE (plant_category_id, month_start, hour_of_day)
HAVING count(*) > 0
