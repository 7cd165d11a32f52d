SELECT week_start, series, zone_idx, zone, count(*) AS seconds, count(*) / 3600 AS hours,
       dense_rank() OVER (ORDER BY week_start DESC)::INT AS week_rank
FROM readings JOIN zones USING (series, zone_idx)
GROUP BY week_start, series, zone_idx, zone
