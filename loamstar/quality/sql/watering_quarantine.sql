WITH checked AS (
    SELECT DISTINCT *, list_filter([
        CASE
            WHEN user_id IS NULL THEN 'missing_user'
            WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
        END,
        CASE
            WHEN plant_id IS NULL THEN 'missing_plant'
            WHEN plant_id NOT IN (SELECT id FROM plants) THEN 'unknown_plant'
        END,
        CASE WHEN created_at IS NULL THEN 'missing_time' WHEN updated_at < created_at THEN 'stored_before_event' END
    ], lambda fault: fault IS NOT NULL) AS reasons
    FROM watering_histories
)
SELECT * FROM checked WHERE len(reasons) > 0
