WITH heights AS (
    SELECT plant_category_id, if(isfinite(height) AND height > 0, height, NULL) * CASE
        WHEN lower(trim(height_unit, ' ')) IN ('cm', 'centimetre') THEN 1
        WHEN lower(trim(height_unit, ' ')) IN ('m', 'metre', 'metres') THEN 100
    END AS cm
    FROM (SELECT DISTINCT * FROM plant_characteristics) c JOIN plants p ON p.id = c.plant_id
)
SELECT plant_category_id, count(cm) AS measured, count(*) - count(cm) AS unusable, avg(cm) AS mean_cm,
    median(cm) AS median_cm, max(cm) AS max_cm
FROM heights
GROUP BY ALL
