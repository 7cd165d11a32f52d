WITH peaks AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY energy DESC, week_start) AS place
    FROM rounded_energy QUALIFY place <= 3
)
SELECT athlete_id, place::INT AS place, week_start, energy, count(watts) AS power_seconds,
       avg((watts <= 188)::INT) AS low_share,
       avg((watts > 188 AND watts <= 263)::INT) AS mid_share,
       avg((watts > 263)::INT) AS high_share
FROM peaks LEFT JOIN timeline USING (athlete_id, week_start) GROUP BY ALL
