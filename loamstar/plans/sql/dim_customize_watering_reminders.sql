SELECT * RENAME (id AS customize_watering_reminder_id) FROM cleansed_customize_watering_reminders
