SELECT user_name, plant_name,
    count(*) FILTER (kind = 'owned') AS owned_rows,
    count(*) FILTER (kind = 'planting') AS planting_rows,
    count(*) FILTER (kind = 'watering') AS watering_rows,
    greatest(owned_rows, 1) * greatest(planting_rows, 1) * greatest(watering_rows, 1) AS fact_rows
FROM named_activities
GROUP BY user_name, plant_name
