SELECT activity_id, time, watts, zone_idx, zone AS power_zone
FROM zoned_samples LEFT JOIN zones ON series = 'power' AND zone_idx = power_idx
