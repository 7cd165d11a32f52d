SELECT start_week AS week_start, sum(kilojoules) AS energy
FROM workouts WHERE start_date >= TIMESTAMP '2024-12-30' GROUP BY ALL
