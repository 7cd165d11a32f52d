SELECT (3 - grouping(start_week) - grouping(sport_type) - grouping(source))::INT AS depth,
       start_week AS week_start, sport_type, source,
       count(*) AS activity_count, count(DISTINCT athlete_id) AS athlete_count,
       sum(kilojoules) AS energy, sum(moving_time) / 3600 AS moving_hours
FROM (SELECT *, CASE device_watts WHEN true THEN 'measured' WHEN false THEN 'estimated'
                     ELSE 'unknown' END AS source
      FROM workouts)
GROUP BY ROLLUP (start_week, sport_type, source)
HAVING count(*) > 0
