SELECT series, week_start, zone_idx, zone, zone_lower, seconds, hours AS value
FROM published_histogram
UNION ALL BY NAME
SELECT 'energy' AS series, start_week AS week_start, sum(kilojoules) AS value
FROM workouts WHERE start_date >= TIMESTAMP '2024-12-30' GROUP BY ALL
