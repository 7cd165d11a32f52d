SELECT ts, activity_id, time, watts, heartrate, temp, cadence, velocity_smooth, altitude, moving
FROM timeline
