WITH events AS (
    SELECT 'owned' AS kind, o.id, user_id, plant_name
    FROM user_plants o LEFT JOIN canonical_name n ON n.id = plant_id
    UNION ALL
    SELECT 'watering', w.id, user_id, plant_name
    FROM watering_histories w LEFT JOIN canonical_name n ON n.id = plant_id
    UNION ALL
    SELECT 'planting', id, user_id, canonical
    FROM user_plant_histories JOIN text_forms ON raw IS NOT DISTINCT FROM plant_name
)
SELECT plant_name,
    count(DISTINCT id) FILTER (kind = 'owned') AS owned,
    count(DISTINCT id) FILTER (kind = 'planting') AS plantings,
    count(DISTINCT id) FILTER (kind = 'watering') AS waterings,
    count(DISTINCT user_id) AS gardeners,
    rank() OVER (ORDER BY waterings DESC) AS watering_rank
FROM events
GROUP BY plant_name
