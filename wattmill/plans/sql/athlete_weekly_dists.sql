SELECT athlete_id, series, week_start, zone_idx, count(*) AS seconds, count(*) / 3600 AS value,
       count(*) / sum(count(*)) OVER (PARTITION BY athlete_id, series, week_start) AS share
FROM readings WHERE start_date >= TIMESTAMP '2025-03-24'
GROUP BY athlete_id, series, week_start, zone_idx
UNION ALL BY NAME
SELECT athlete_id, 'energy' AS series, start_week AS week_start, sum(kilojoules) AS value
FROM workouts WHERE start_date >= TIMESTAMP '2025-03-24' GROUP BY ALL
