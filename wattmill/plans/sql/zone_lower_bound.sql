SELECT series, week_start, zone, zone_lower FROM published_histogram
