SELECT series, week_start, zone_idx, zone, zone_lower, count(*) AS seconds, count(*) / 3600 AS value
FROM readings JOIN zones USING (series, zone_idx)
WHERE start_date >= TIMESTAMP '2025-03-24' GROUP BY ALL
UNION ALL BY NAME
SELECT 'energy' AS series, start_week AS week_start, sum(kilojoules) AS value
FROM workouts WHERE start_date >= TIMESTAMP '2025-03-24' GROUP BY ALL
