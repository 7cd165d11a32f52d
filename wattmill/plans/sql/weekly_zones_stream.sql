SELECT athlete_id, week_start, series, zone_idx, count(*) AS seconds, count(*) / 3600 AS hours
FROM readings GROUP BY ALL
