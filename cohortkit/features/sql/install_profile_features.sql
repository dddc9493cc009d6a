-- uses: first_events, first_week_events, device_hardware_match, entry_device_asof
WITH registered AS (
    SELECT idfv, (min(createdate) - INTERVAL 3 HOUR)::DATE AS day
    FROM first_week_events JOIN dim_users USING (user_id) GROUP BY ALL
), screens AS (
    SELECT idfv, release_date, num_pixels,
           if(num_pixels IS NULL, '0x0', display_resolution) AS resolution
    FROM device_hardware_match LEFT JOIN device_catalog USING (catalog_id)
)
SELECT f.idfv, coalesce(event_time::DATE - release_date, 0) AS days_since_release,
       split_part(resolution, 'x', 1)::BIGINT AS screen_width,
       split_part(resolution, 'x', 2)::BIGINT AS screen_height,
       coalesce(num_pixels, 0) AS num_pixels,
       coalesce(day - event_time::DATE, 7) AS days_to_registration,
       sum(if(channel = 'desktop', cef, 0)) AS cef_desktop,
       sum(if(channel = 'moweb', cef, 0)) AS cef_moweb, sum(if(channel = 'app', cef, 0)) AS cef_app
FROM first_events f JOIN screens USING (idfv) LEFT JOIN registered USING (idfv)
LEFT JOIN entry_device_asof e
    ON e.idfv = f.idfv AND entry_time BETWEEN event_time AND event_time + INTERVAL 7 DAY
GROUP BY ALL
