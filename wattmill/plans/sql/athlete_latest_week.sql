SELECT athlete_id, series, zone_idx, week_start, count(*) AS seconds, count(*) / 3600 AS hours
FROM readings WHERE start_date >= TIMESTAMP '2025-06-09'
GROUP BY athlete_id, series, zone_idx, week_start
QUALIFY week_start = max(week_start) FILTER (series = 'power') OVER (PARTITION BY athlete_id)
