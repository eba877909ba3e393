WITH counted AS (
    SELECT id AS plant_id,
        (SELECT count(DISTINCT id) FROM plant_reminders WHERE plant_id = p.id) AS reminders,
        (SELECT count(DISTINCT id) FROM plant_faqs WHERE plant_id = p.id) AS faqs,
        (SELECT count(DISTINCT id) FROM plant_instructions WHERE plant_id = p.id) AS instructions,
        (SELECT count(DISTINCT id) FROM plant_characteristics WHERE plant_id = p.id) AS characteristics
    FROM plants p
), steps AS (
    SELECT plant_id, list(coalesce(step_number, 0) ORDER BY step_number) AS numbers
    FROM (SELECT DISTINCT * FROM plant_instructions)
    GROUP BY plant_id
)
SELECT counted.*, least(reminders, faqs, instructions, characteristics) > 0 AS in_fact,
    coalesce(numbers = range(1, instructions + 1), false) AS steps_in_order
FROM counted LEFT JOIN steps USING (plant_id)
