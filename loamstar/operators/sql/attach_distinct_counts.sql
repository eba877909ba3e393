SELECT id, user_id, plant_id,
    count(DISTINCT user_id) OVER () AS owner_count,
    count(DISTINCT plant_id) OVER () AS plant_count
FROM user_plants
