SELECT athlete_id, power_idx AS zone_idx, (floor(temp / 5) * 5)::BIGINT AS temp_band,
       count(*) AS seconds, avg(watts) AS mean_watts, avg(heartrate) AS mean_heartrate,
       median(heartrate) AS median_heartrate
FROM working WHERE temp IS NOT NULL GROUP BY ALL
