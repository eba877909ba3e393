SELECT date_trunc('month', u.created_at)::DATE AS cohort_month, count(DISTINCT u.id) AS signed_up,
    count(DISTINCT o.user_id) AS added_plant, count(DISTINCT w.user_id) AS watered_plant
FROM users u
LEFT JOIN user_plants o
    ON o.user_id = u.id AND o.created_at BETWEEN u.created_at AND u.created_at + INTERVAL 7 DAYS
LEFT JOIN watering_histories w
    ON w.user_id = o.user_id AND w.plant_id = o.plant_id
    AND w.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 7 DAYS
WHERE u.created_at IS NOT NULL
GROUP BY ALL
