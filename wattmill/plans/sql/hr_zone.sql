SELECT activity_id, time, heartrate, zone_idx, zone AS hr_zone
FROM zoned_samples LEFT JOIN zones ON series = 'hr' AND zone_idx = hr_idx
