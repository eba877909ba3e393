WITH dates AS (
    SELECT DISTINCT user_id, created_at::DATE AS watered_on
    FROM watering_histories
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), anchored AS (
    SELECT *, watered_on - (row_number() OVER (PARTITION BY user_id ORDER BY watered_on))::INTEGER AS anchor
    FROM dates
), runs AS (
    SELECT user_id, count(*) AS span, min(watered_on) AS first_on, max(watered_on) AS last_on
    FROM anchored
    GROUP BY user_id, anchor
)
SELECT user_id, sum(span)::BIGINT AS watering_days, count(*) AS streaks, max(span) AS longest_days,
    first(first_on ORDER BY span DESC, first_on) AS longest_start,
    max(if(last_on = DATE '2024-06-30', span, 0)) AS current_days
FROM runs
GROUP BY user_id
