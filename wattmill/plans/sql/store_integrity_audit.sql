WITH compared AS (
    SELECT coalesce(id, s.activity_id) AS activity_id, athlete_id, start_date, manual, device_watts,
           has_heartrate, count(s.activity_id) AS sample_count,
           count(watts) AS with_power, count(heartrate) AS with_pulse
    FROM workouts FULL JOIN samples s ON id = s.activity_id GROUP BY ALL
)
SELECT activity_id, fault, athlete_id, start_date, sample_count
FROM compared, LATERAL (VALUES
    ('orphan_samples', start_date IS NULL),
    ('missing_samples', sample_count = 0 AND manual IS NOT TRUE),
    ('missing_power', sample_count > 0 AND device_watts AND with_power = 0),
    ('missing_heartrate', sample_count > 0 AND has_heartrate AND with_pulse = 0)
) faults(fault, holds)
WHERE holds
