SELECT week_start, athlete_id, energy,
       rank() OVER (PARTITION BY week_start ORDER BY energy DESC) AS energy_rank,
       count(*) OVER (PARTITION BY week_start) AS athlete_count,
       cume_dist() OVER (PARTITION BY week_start ORDER BY energy) AS percentile
FROM rounded_energy
