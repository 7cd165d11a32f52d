-- The athletes and weeks that get a forecast, with what came true.
SELECT athlete_id, week_start,
       coalesce(sum(kilojoules) FILTER (start_week = week_start), 0) AS actual,
       coalesce(sum(kilojoules) FILTER (start_week = week_start - 7), 0) AS previous
FROM workouts, (SELECT DATE '2025-05-26' + unnest([0, 7, 14, 21]) AS week_start)
GROUP BY ALL HAVING bool_or(week_start - start_week BETWEEN 1 AND 28) ORDER BY ALL
