-- uses: device_attribution, entry_device_asof
WITH fees AS (
    SELECT d.idfv,
           sum(if(entry_time <= install_time + INTERVAL 1 DAY, cef, 0)) AS day1_cef,
           sum(if(entry_time <= install_time + INTERVAL 2 DAY, cef, 0)) AS day2_cef,
           sum(if(entry_time <= install_time + INTERVAL 3 DAY, cef, 0)) AS day3_cef,
           sum(if(entry_time <= install_time + INTERVAL 4 DAY, cef, 0)) AS day4_cef,
           sum(if(entry_time <= install_time + INTERVAL 5 DAY, cef, 0)) AS day5_cef,
           sum(if(entry_time <= install_time + INTERVAL 6 DAY, cef, 0)) AS day6_cef,
           sum(if(entry_time <= install_time + INTERVAL 7 DAY, cef, 0)) AS day7_cef,
           sum(if(entry_time <= install_time + INTERVAL 90 DAY, cef, 0)) AS day90_cef
    FROM device_attribution d
    LEFT JOIN entry_device_asof e ON e.idfv = d.idfv AND entry_time >= install_time
    GROUP BY ALL
), activity AS (
    SELECT idfv, count(DISTINCT event_id) AS events,
           date_sub('second', min(event_time), max(event_time)) AS seconds
    FROM device_attribution JOIN events_client USING (idfv)
    WHERE event_time BETWEEN install_time AND install_time + INTERVAL 7 DAY
    GROUP BY ALL
), clock AS (
    SELECT *, 2 * pi() * date_sub('second', install_day, install_time) / 86400 AS angle
    FROM device_attribution
)
SELECT fees.*,
       len([x FOR x IN [day1_cef, day2_cef, day3_cef, day4_cef, day5_cef, day6_cef]
            IF x = day7_cef]) AS stagnant_spans,
       coalesce(events, 0) AS num_events, coalesce(seconds, 0) AS event_seconds,
       dayofweek(install_day) + 1 AS day_of_week, round(sin(angle), 6) AS sin_installed,
       round(cos(angle), 6) AS cos_installed,
       CASE platform WHEN 'ios' THEN 0 WHEN 'android' THEN 1 ELSE -1 END AS platform_code,
       (network = 'UNATTRIBUTED')::INT AS is_organic
FROM clock JOIN fees USING (idfv) LEFT JOIN activity USING (idfv)
