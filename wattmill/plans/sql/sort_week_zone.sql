SELECT week_start, zone_idx, zone, seconds, hours
FROM published_histogram WHERE series = 'power' ORDER BY week_start, zone_idx
