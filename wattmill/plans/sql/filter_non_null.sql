SELECT ts, activity_id, watts, zone AS power_zone
FROM readings JOIN zones USING (series, zone_idx)
WHERE series = 'power' AND start_date >= TIMESTAMP '2024-06-17'
