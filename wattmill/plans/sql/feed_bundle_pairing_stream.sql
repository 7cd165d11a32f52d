SELECT delivery_id, bundle_id, d.activity_id,
       (epoch_us(b.landed_at) - epoch_us(d.landed_at)) / 1e6 AS wait_seconds
FROM activity_feed d
LEFT JOIN channel_bundles b
    ON b.activity_id = d.activity_id
   AND abs(epoch_us(b.landed_at) - epoch_us(d.landed_at)) <= 3600e6
