-- uses: device_sessions
SELECT idfv, min(event_day) AS install_day, min(start_ts) AS install_time,
       max(end_ts) AS last_active, max(platform) AS platform, max(device_type) AS device_type,
       max(device_model) AS device_model
FROM device_sessions
GROUP BY ALL
