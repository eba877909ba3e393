WITH steps AS (
    SELECT plant_id, list(modelled ORDER BY step_number NULLS LAST, id) AS items
    FROM (SELECT DISTINCT * FROM plant_instructions) JOIN text_forms ON raw IS NOT DISTINCT FROM step_title
    GROUP BY plant_id
), asked AS (
    SELECT plant_id, list(question ORDER BY id, question) AS items
    FROM (
        SELECT DISTINCT plant_id, id, modelled AS question
        FROM plant_faqs JOIN text_forms ON raw IS NOT DISTINCT FROM question
    )
    GROUP BY plant_id
), schedules AS (
    SELECT plant_id, list(DISTINCT id ORDER BY id) AS items FROM plant_reminders GROUP BY plant_id
)
SELECT id AS plant_id, plant_name, coalesce(steps.items, []) AS step_titles,
    coalesce(asked.items, []) AS questions, coalesce(schedules.items, []) AS reminder_ids
FROM canonical_name
LEFT JOIN steps ON steps.plant_id = id
LEFT JOIN asked ON asked.plant_id = id
LEFT JOIN schedules ON schedules.plant_id = id
