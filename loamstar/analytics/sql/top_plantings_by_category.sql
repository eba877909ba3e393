WITH counted AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, c.modelled AS plant_category,
        n.canonical AS plant_name, count(DISTINCT id) AS plantings
    FROM user_plant_histories
    JOIN text_forms c ON c.raw IS NOT DISTINCT FROM plant_category
    JOIN text_forms n ON n.raw IS NOT DISTINCT FROM plant_name
    WHERE created_at IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT month_start, plant_category, row_number() OVER (peers ORDER BY plantings DESC, plant_name) AS place,
    plant_name, plantings, (sum(plantings) OVER peers)::BIGINT AS category_plantings
FROM counted
WINDOW peers AS (PARTITION BY month_start, plant_category)
QUALIFY place <= 3
