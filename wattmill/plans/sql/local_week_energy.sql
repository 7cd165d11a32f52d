WITH weeks AS (
    SELECT *, coalesce(date_trunc('week', start_date_local)::DATE, start_week) AS local_week
    FROM workouts
)
SELECT athlete_id, week_start, coalesce(u.n, 0) AS utc_count, coalesce(l.n, 0) AS local_count,
       u.energy AS utc_energy, l.energy AS local_energy, coalesce(moved, 0) AS moved_in
FROM (SELECT athlete_id, start_week AS week_start, count(*) AS n, sum(kilojoules) AS energy
      FROM weeks GROUP BY ALL) u
FULL JOIN (SELECT athlete_id, local_week AS week_start, count(*) AS n, sum(kilojoules) AS energy,
                  count(*) FILTER (local_week <> start_week) AS moved
           FROM weeks GROUP BY ALL) l USING (athlete_id, week_start)
