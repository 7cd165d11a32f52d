WITH periods(report, cutoff) AS (
    VALUES ('weekly_energy', TIMESTAMP '-infinity'), ('weekly_dists', TIMESTAMP '2024-12-30'),
           ('latest_week', TIMESTAMP '2025-06-09')
)
SELECT athlete_id, report, series, week_start, zone_idx, zone, zone_lower,
       count(*) AS seconds, count(*) / 3600 AS value,
       CASE report WHEN 'latest_week' THEN format(
           'Power and heart rate distributions for the latest week (starting {})', week_start
       ) END AS title
FROM readings JOIN zones USING (series, zone_idx)
JOIN periods ON start_date >= cutoff AND report != 'weekly_energy'
GROUP BY athlete_id, report, series, week_start, zone_idx, zone, zone_lower
QUALIFY report = 'weekly_dists'
     OR week_start = max(week_start) FILTER (series = 'power') OVER (PARTITION BY athlete_id, report)
UNION ALL BY NAME
SELECT athlete_id, report, 'energy' AS series, start_week AS week_start, sum(kilojoules) AS value
FROM workouts JOIN periods ON start_date >= cutoff AND report != 'latest_week' GROUP BY ALL
