SELECT * REPLACE (
    coalesce(step_title, '-') AS step_title,
    coalesce(step_description, '-') AS step_description,
    coalesce(step_image_url, '-') AS step_image_url,
    coalesce(additional_tips, '-') AS additional_tips
)
FROM plant_instructions
