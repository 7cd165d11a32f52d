WITH ingested AS (
    SELECT activity_id, start_date, time, watts, heartrate
    FROM ingested_samples JOIN ingested_records ON id = activity_id
),
states AS (
    SELECT 0 AS run, activity_id, start_date, time, watts, heartrate FROM timeline
    UNION ALL SELECT 1, * FROM ingested
    UNION ALL SELECT 2, * FROM ingested ANTI JOIN activity_deletions USING (activity_id)
),
placed AS (
    SELECT run, series, date_trunc('week', start_date + to_seconds(time))::DATE AS week_start,
           CASE series WHEN 'power' THEN watts ELSE heartrate END AS reading, breaks
    FROM states, default_breaks
),
counted AS (
    SELECT run, week_start, series, len([b FOR b IN breaks IF b < reading])::INT AS zone_idx,
           count(*) AS seconds
    FROM placed WHERE week_start IS NOT NULL AND reading IS NOT NULL GROUP BY ALL
),
weeks AS (
    SELECT run, week_start, list((series, zone_idx, seconds) ORDER BY series, zone_idx) AS content
    FROM counted GROUP BY run, week_start
),
compared AS (
    SELECT this.run, this.week_start,
           CASE WHEN previous.run IS NULL THEN 'added'
                WHEN previous.content = this.content THEN 'unchanged' ELSE 'changed' END AS status
    FROM weeks this
    LEFT JOIN weeks previous ON previous.week_start = this.week_start AND previous.run = this.run - 1
    WHERE this.run > 0
)
SELECT ['ingest', 'deletions'][run] AS phase, week_start, series, zone_idx, zone, seconds,
       seconds / 3600 AS hours,
       dense_rank() OVER (PARTITION BY run ORDER BY week_start DESC)::INT AS week_rank,
       status AS week_status
FROM counted JOIN zones USING (series, zone_idx) JOIN compared USING (run, week_start)
