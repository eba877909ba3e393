WITH entries AS (
    SELECT plant_id, 'step' AS kind, id, step_number, modelled AS text
    FROM plant_instructions JOIN text_forms ON raw IS NOT DISTINCT FROM step_title
    UNION
    SELECT plant_id, 'question', id, NULL, modelled
    FROM plant_faqs JOIN text_forms ON raw IS NOT DISTINCT FROM question
    UNION
    SELECT plant_id, 'schedule', id, NULL, NULL FROM plant_reminders
)
SELECT * FROM entries WHERE plant_id IS NOT NULL
