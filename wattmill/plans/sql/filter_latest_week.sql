SELECT series, week_start, zone_idx, zone, seconds, hours FROM latest_histogram
