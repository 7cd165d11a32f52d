SELECT DISTINCT week_start,
       format('Power and heart rate distributions for the latest week (starting {})', week_start)
           AS title
FROM latest_histogram
