WITH versions AS (SELECT * FROM ranked_versions QUALIFY age = min(age) OVER (PARTITION BY id, updated_at))
SELECT id AS my_plant_id, row_number() OVER timeline AS version_number, user_id, plant_id, customize_name,
    last_watered_at, updated_at AS valid_from, lead(updated_at) OVER timeline AS valid_to, age = 1 AS is_current
FROM versions
WINDOW timeline AS (PARTITION BY id ORDER BY age DESC)
