WITH active AS (
    SELECT athlete_id, start_date::DATE AS day, coalesce(sum(kilojoules), 0) AS spent
    FROM workouts GROUP BY ALL
),
calendar AS (
    SELECT athlete_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM active GROUP BY athlete_id
)
SELECT c.athlete_id, c.day, coalesce(sum(spent) FILTER (a.day = c.day), 0) AS energy,
       sum(spent / 42 * pow(41 / 42, c.day - a.day)) AS fitness,
       sum(spent / 7 * pow(6 / 7, c.day - a.day)) AS fatigue
FROM calendar c JOIN active a ON a.athlete_id = c.athlete_id AND a.day <= c.day
GROUP BY c.athlete_id, c.day
