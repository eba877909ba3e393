WITH lists AS (
    SELECT DISTINCT id, plant_id, split(weather_condition, ',') AS conditions,
        split(condition_description, ',') AS descriptions
    FROM plant_reminders
)
SELECT id AS watering_reminders_id, plant_id, item_number, trim(conditions[item_number], ' ') AS weather,
    nullif(trim(descriptions[item_number], ' '), '') AS advice,
    coalesce(len(conditions) = len(descriptions), false) AS lists_match
FROM (SELECT *, generate_subscripts(conditions, 1) AS item_number FROM lists)
WHERE weather != ''
