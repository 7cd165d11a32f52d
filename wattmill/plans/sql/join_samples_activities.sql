SELECT samples.*, start_date FROM samples LEFT JOIN workouts ON id = activity_id
