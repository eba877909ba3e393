SELECT p.id AS plant_id, plant_name, description, is_toxic, harvest_duration, sunlight, planting_time,
    c.name AS plant_category, climate_condition, additional_tips, p.created_at, p.updated_at
FROM cleansed_plants p
JOIN canonical_name n ON n.id = p.id
LEFT JOIN cleansed_plant_categories c ON c.id = p.plant_category_id
