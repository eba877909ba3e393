SELECT i.*,
    c.* EXCLUDE (id) RENAME (created_at AS created_at_category, updated_at AS updated_at_category),
    p.* EXCLUDE (id) RENAME (
        name AS name_plant, description AS description_plant, created_at AS created_at_plant,
        updated_at AS updated_at_plant, additional_tips AS additional_tips_plant
    )
FROM plant_instructions i
LEFT JOIN plant_instruction_categories c ON c.id = i.instruction_category_id
LEFT JOIN plants p ON p.id = i.plant_id
