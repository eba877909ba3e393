SELECT * REPLACE (nullif(customize_name, '') AS customize_name) FROM extracted_user_plants
