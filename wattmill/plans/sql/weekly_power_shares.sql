-- The shares by which training weeks are clustered and mixes are recommended.
SELECT athlete_id, week_start, count(*) AS seconds, avg((watts <= 188)::INT) AS low_share,
       avg((watts BETWEEN 189 AND 263)::INT) AS mid_share, avg((watts > 263)::INT) AS high_share
FROM readings WHERE series = 'power' GROUP BY ALL ORDER BY ALL
