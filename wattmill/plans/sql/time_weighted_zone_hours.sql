WITH pulses AS (
    SELECT athlete_id, week_start, max(zone_idx) AS zone_idx,
           lead(time) OVER (PARTITION BY activity_id ORDER BY time) - time AS step
    FROM readings WHERE series = 'hr' GROUP BY athlete_id, week_start, activity_id, time
)
SELECT athlete_id, week_start, zone_idx, count(*) AS reading_count,
       sum(CASE WHEN step <= 15 THEN step ELSE 1 END)::BIGINT AS seconds, seconds / 3600 AS hours
FROM pulses GROUP BY athlete_id, week_start, zone_idx
