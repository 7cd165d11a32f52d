SELECT zone AS power_zone, week_start, seconds, hours
FROM published_histogram WHERE series = 'power'
