-- The owned plants' rows, numbered from the newest of each id. Nulls sort last.
SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC, user_id DESC, plant_id DESC, created_at DESC, last_watered_at DESC,
        customize_name DESC, instruction_category1 DESC, instruction_category2 DESC,
        instruction_category3 DESC, instruction_category4 DESC
) AS age
FROM user_plants
