-- The examples that the model of weekly energy learns from.
SELECT sum(kilojoules) AS target, count(*) AS workouts, avg(moving_time / 60) AS mean_minutes,
       avg(average_watts) AS mean_watts, avg((commute IS TRUE)::INT) AS commute_share,
       avg((trainer IS TRUE)::INT) AS trainer_share
FROM workouts WHERE kilojoules + moving_time + average_watts IS NOT NULL
GROUP BY athlete_id, start_week
