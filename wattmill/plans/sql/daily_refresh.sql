WITH placed AS (
    SELECT start_date, series,
           date_trunc('week', start_date + to_seconds(time))::DATE AS week_start,
           CASE series WHEN 'power' THEN watts ELSE heartrate END AS reading, breaks
    FROM ingested_samples JOIN ingested_records ON id = activity_id, default_breaks
),
counted AS (
    SELECT *, len([b FOR b IN breaks IF b < reading])::INT AS zone_idx
    FROM placed WHERE week_start IS NOT NULL AND reading IS NOT NULL
),
energy AS (
    SELECT 'energy' AS series, date_trunc('week', start_date)::DATE AS week_start,
           sum(kilojoules) AS value
    FROM ingested_records GROUP BY ALL
),
last_weeks AS (FROM counted WHERE start_date >= TIMESTAMP '2025-06-23')
SELECT 'weekly_dists' AS report, series, week_start, zone_idx,
       count(*) AS seconds, count(*) / 3600 AS value
FROM counted WHERE start_date >= TIMESTAMP '2025-01-13' GROUP BY ALL
UNION ALL BY NAME
SELECT 'latest_week' AS report, series, week_start, zone_idx,
       count(*) AS seconds, count(*) / 3600 AS value
FROM last_weeks
WHERE week_start = (SELECT max(week_start) FROM last_weeks WHERE series = 'power') GROUP BY ALL
UNION ALL BY NAME
SELECT 'weekly_dists' AS report, * FROM energy WHERE week_start >= DATE '2025-01-13'
UNION ALL BY NAME
SELECT 'weekly_energy' AS report, * FROM energy
