-- uses: first_events, click_report_import
WITH ids AS (
    SELECT DISTINCT idfv, unnest([idfv, idfa, android_id]) AS id FROM events_client
), clicks AS (
    SELECT ids.idfv AS device, c.*
    FROM click_report_import c
    JOIN ids ON id = if(platform = 'ios', coalesce(c.idfa, c.idfv), coalesce(android_id, adid))
    WHERE id NOT IN ('N/A', '00000000-0000-0000-0000-000000000000')
)
SELECT e.idfv, e.app_name, event_time AS install_time, click_date AS last_click_time,
       click_id AS last_click_id, network_name AS last_click_network
FROM first_events e
LEFT JOIN clicks c ON device = e.idfv AND c.app_name = e.app_name AND click_date < event_time
QUALIFY row_number() OVER (
    PARTITION BY e.idfv ORDER BY click_date DESC, click_id NULLS LAST, network_name NULLS LAST) = 1
