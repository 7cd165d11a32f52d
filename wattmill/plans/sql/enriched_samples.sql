SELECT ts, activity_id, time, watts, heartrate, temp, cadence, velocity_smooth, altitude, moving,
       power.zone AS power_zone, hr.zone AS hr_zone
FROM timeline
LEFT JOIN zones power ON power.series = 'power' AND power.zone_idx = power_idx
LEFT JOIN zones hr ON hr.series = 'hr' AND hr.zone_idx = hr_idx
WHERE start_date >= TIMESTAMP '2024-06-17'
