SELECT id, start_date, start_week - INTERVAL 24 WEEKS AS cutoff FROM workouts
