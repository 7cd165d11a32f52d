SELECT id, start_date, start_week AS week_start FROM workouts
