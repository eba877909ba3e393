SELECT * REPLACE (
    nullif(name, '') AS name,
    nullif(description, '') AS description,
    nullif(sunlight, '') AS sunlight,
    nullif(planting_time, '') AS planting_time,
    nullif(climate_condition, '') AS climate_condition,
    nullif(additional_tips, '') AS additional_tips
)
FROM plants
