-- Who owns what, in any version.
SELECT DISTINCT user_id, plant_id FROM user_plants WHERE user_id IS NOT NULL AND plant_id IS NOT NULL
