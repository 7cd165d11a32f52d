SELECT activity_id, time, ts FROM timeline
