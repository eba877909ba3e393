-- The activity fact's table-wide measures.
SELECT
    (SELECT count(DISTINCT id) FROM watering_histories) AS watering_count,
    (SELECT count(DISTINCT id) FROM user_plant_histories) AS planting_count,
    (SELECT count(DISTINCT id) FROM user_plants) AS user_plant_count
