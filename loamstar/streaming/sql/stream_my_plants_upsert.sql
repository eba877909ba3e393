SELECT * EXCLUDE (age) FROM ranked_versions WHERE age = 1
