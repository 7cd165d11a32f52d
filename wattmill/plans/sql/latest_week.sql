SELECT max(week_start) AS week_start FROM latest_histogram
