SELECT start_week AS week_start, sum(kilojoules) AS energy FROM workouts GROUP BY ALL
