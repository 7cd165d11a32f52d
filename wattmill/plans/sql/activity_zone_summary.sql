WITH grouped AS (
    SELECT id, athlete_id, sport_type, start_week, count(activity_id) AS sample_count,
           histogram(power_idx) AS power, histogram(hr_idx) AS hr
    FROM workouts LEFT JOIN zoned_samples ON id = activity_id GROUP BY ALL
)
SELECT id AS activity_id, athlete_id, sport_type, start_week AS week_start, sample_count,
       [coalesce(power[z::INT], 0)::BIGINT FOR z IN range(9)] AS power_seconds,
       [coalesce(hr[z::INT], 0)::BIGINT FOR z IN range(7)] AS hr_seconds
FROM grouped
