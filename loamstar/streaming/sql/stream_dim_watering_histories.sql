SELECT * FROM dim_watering_histories
