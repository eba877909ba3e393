-- Every distinct text in the tables, and null.
SELECT NULL::VARCHAR AS raw
UNION SELECT unnest([url, html])
    FROM pages
UNION SELECT unnest([name, email, password, otp, url_image, fcm_token])
    FROM users
UNION SELECT unnest([name, description, sunlight, planting_time, climate_condition, additional_tips])
    FROM plants
UNION SELECT unnest([name, image_url])
    FROM plant_categories
UNION SELECT unnest([name, description, image_url])
    FROM plant_instruction_categories
UNION SELECT unnest(["each", unit, watering_time, weather_condition, condition_description])
    FROM plant_reminders
UNION SELECT unnest([question, answer])
    FROM plant_faqs
UNION SELECT unnest([step_title, step_description, step_image_url, additional_tips])
    FROM plant_instructions
UNION SELECT unnest([height_unit, wide_unit, leaf_color])
    FROM plant_characteristics
UNION SELECT unnest([last_watered_at, customize_name])
    FROM user_plants
UNION SELECT unnest([plant_name, plant_category])
    FROM user_plant_histories
UNION SELECT unnest(["time", "type"])
    FROM customize_watering_reminders
