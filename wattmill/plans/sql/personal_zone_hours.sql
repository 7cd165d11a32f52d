WITH usable AS (
    FROM zone_schemes
    WHERE len(breaks) > 0 AND list_count(breaks) = len(breaks)
      AND len([i FOR i IN range(1, len(breaks)) IF breaks[i] >= breaks[i + 1]]) = 0
),
in_force AS (
    SELECT id AS activity_id, metric AS series, scheme_id, breaks AS own_breaks
    FROM workouts JOIN usable USING (athlete_id)
    WHERE epoch_us(valid_from) <= epoch_us(start_date)
    QUALIFY row_number() OVER (PARTITION BY id, metric ORDER BY valid_from DESC, scheme_id DESC) = 1
)
SELECT athlete_id, series, week_start, scheme_id,
       len([b FOR b IN coalesce(own_breaks, breaks) IF b < reading])::INT AS zone_idx,
       count(*) AS seconds, count(*) / 3600 AS hours
FROM readings JOIN default_breaks USING (series) LEFT JOIN in_force USING (activity_id, series)
GROUP BY ALL
