SELECT activity_id, time, watts, heartrate, temp FROM file_rows
