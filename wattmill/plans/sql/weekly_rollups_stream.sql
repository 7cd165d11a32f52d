SELECT series, week_start, zone_idx, count(*) AS seconds, count(*) / 3600 AS value
FROM readings GROUP BY ALL
UNION ALL BY NAME
SELECT 'energy' AS series, start_week AS week_start, sum(kilojoules) AS value
FROM workouts GROUP BY ALL
