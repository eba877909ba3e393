SELECT DISTINCT * FROM user_plants
