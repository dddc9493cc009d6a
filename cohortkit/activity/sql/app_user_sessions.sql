-- uses: device_sessions
-- Each device session once for every user with an event in it.
SELECT DISTINCT e.user_id, s.idfv, s.start_ts, s.duration_s
FROM device_sessions s
JOIN events_client e ON e.idfv = s.idfv AND e.event_time BETWEEN s.start_ts AND s.end_ts
