-- Owned plants, plantings and waterings, with everything that an activity fact can match them on.
WITH plant_names AS (
    SELECT id AS plant_id, modelled AS full_name, canonical AS plant_name
    FROM plants JOIN text_forms ON raw IS NOT DISTINCT FROM name
), activities AS (
    SELECT 'owned' AS kind, id, user_id, full_name, plant_name
    FROM cleansed_user_plants LEFT JOIN plant_names USING (plant_id)
    UNION ALL
    SELECT DISTINCT 'planting', id, coalesce(user_id, 0), modelled, canonical
    FROM user_plant_histories JOIN text_forms ON raw IS NOT DISTINCT FROM plant_name
    UNION ALL
    SELECT 'watering', id, user_id, full_name, plant_name
    FROM cleansed_watering_histories LEFT JOIN plant_names USING (plant_id)
)
SELECT activities.*, user_name FROM activities LEFT JOIN dim_users USING (user_id)
