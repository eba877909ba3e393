SELECT i.id AS plant_instruction_id, c.name AS name_instruction_categories, step_number, step_title,
    step_description, step_image_url, additional_tips, i.created_at, i.updated_at
FROM cleansed_plant_instructions i
LEFT JOIN cleansed_plant_instruction_categories c ON c.id = i.instruction_category_id
