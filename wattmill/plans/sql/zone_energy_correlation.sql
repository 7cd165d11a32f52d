WITH shares AS (
    SELECT athlete_id, week_start, z.zone_idx, avg((r.zone_idx = z.zone_idx)::INT) AS share
    FROM readings r JOIN zones z USING (series) WHERE series = 'power' GROUP BY ALL
)
SELECT athlete_id, zone_idx, count(*) AS week_count, avg(share) AS mean_share,
       CASE WHEN count(*) >= 3 AND count(DISTINCT share) > 1 AND count(DISTINCT energy) > 1
            THEN corr(share, energy) END AS correlation
FROM shares JOIN rounded_energy USING (athlete_id, week_start) GROUP BY ALL
