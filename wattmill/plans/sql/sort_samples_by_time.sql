SELECT row_number() OVER (
           ORDER BY ts NULLS LAST, activity_id, watts NULLS LAST, heartrate NULLS LAST
       ) AS row_no,
       ts, activity_id, watts, heartrate
FROM timeline
