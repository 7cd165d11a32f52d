SELECT athlete_id, power_idx AS power_zone_idx, hr_idx AS hr_zone_idx, count(*) AS seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY athlete_id, power_idx) AS share_of_power_zone,
       count(*) / sum(count(*)) OVER (PARTITION BY athlete_id, hr_idx) AS share_of_hr_zone
FROM timeline WHERE watts IS NOT NULL AND heartrate IS NOT NULL
GROUP BY athlete_id, power_idx, hr_idx
