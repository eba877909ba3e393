SELECT * EXCLUDE (password, otp, fcm_token) FROM users
