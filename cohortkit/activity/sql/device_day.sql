-- uses: device_sessions
SELECT idfv, event_day, min(start_ts) AS first_active, max(end_ts) AS last_active,
       count(*) AS sessions, sum(duration_s)::BIGINT AS play_duration_s, max(platform) AS platform,
       max(device_type) AS device_type, max(device_model) AS device_model
FROM device_sessions
GROUP BY ALL
