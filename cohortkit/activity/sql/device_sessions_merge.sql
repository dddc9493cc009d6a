-- uses: device_sessions
WITH marked AS (
    SELECT idfv, event_time,
           event_time > lag(event_time) OVER (PARTITION BY idfv ORDER BY event_time)
               + INTERVAL 15 MINUTE AS opens
    FROM events_client
    WHERE received_at < '2024-06-15' AND received_at <= event_time + INTERVAL 1 HOUR
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY idfv ORDER BY event_time) AS n FROM marked
), former AS (
    SELECT idfv AS device, min(event_time) AS began, max(event_time) AS ended
    FROM numbered GROUP BY idfv, n HAVING ended >= began + INTERVAL 1 SECOND
)
SELECT idfv, start_ts, end_ts, duration_s, count(device) AS absorbed,
       CASE WHEN count(device) = 0 THEN 'inserted'
            WHEN bool_or(began = start_ts AND ended = end_ts) THEN 'kept'
            ELSE 'extended' END AS change_type
FROM device_sessions LEFT JOIN former ON device = idfv AND began >= start_ts AND ended <= end_ts
GROUP BY idfv, start_ts, end_ts, duration_s
