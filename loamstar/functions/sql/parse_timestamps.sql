SELECT id, last_watered_at,
    CASE WHEN regexp_full_match(last_watered_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?')
        AND last_watered_at NOT LIKE '0000%' THEN try_cast(last_watered_at AS TIMESTAMP) END AS parsed_at
FROM user_plants
