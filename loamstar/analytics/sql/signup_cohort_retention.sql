WITH cohorts AS (
    SELECT id AS user_id, date_trunc('month', created_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM users
)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE) AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM cohorts JOIN watering_histories USING (user_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_users
