WITH RECURSIVE spans AS (
    SELECT id, athlete_id, start_date,
           start_date + to_seconds(greatest(coalesce(elapsed_time, 1), 1)) AS end_date
    FROM workouts
),
links AS (
    SELECT a.id, b.id AS other FROM spans a JOIN spans b USING (athlete_id)
    WHERE a.start_date < b.end_date AND b.start_date < a.end_date
),
reached(id, origin) AS (
    SELECT id, id FROM spans
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id AS activity_id, athlete_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY kilojoules DESC NULLS LAST, id) = 1
           AS is_primary
FROM workouts JOIN (SELECT id, min(origin) AS group_id FROM reached GROUP BY id) USING (id)
