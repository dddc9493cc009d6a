-- uses: cash_event_extract, device_sessions, device_day, device_lifetime, entry_device_asof
-- uses: entry_net_revenue, hourly_export_import, device_summary, device_hardware_match
WITH requests AS (
    SELECT user_id AS requester, erasure.* FROM dim_users WHERE erasure.status = 'initiated'
), owned AS (
    SELECT DISTINCT idfv AS device, devices_stage, ads_stage
    FROM events_client JOIN requests ON user_id = requester
    WHERE idfv NOT IN ('N/A', '00000000-0000-0000-0000-000000000000')
), built AS (
    SELECT 'cash_event_extract' AS table_name, user_id, idfv AS id FROM cash_event_extract
    UNION ALL SELECT 'device_sessions', NULL, idfv FROM device_sessions
    UNION ALL SELECT 'device_day', NULL, idfv FROM device_day
    UNION ALL SELECT 'device_lifetime', NULL, idfv FROM device_lifetime
    UNION ALL SELECT 'entry_device_asof', user_id, idfv FROM entry_device_asof
    UNION ALL SELECT 'entry_net_revenue', user_id, idfv FROM entry_net_revenue
    UNION ALL SELECT 'hourly_export_import', user_id, display_name FROM hourly_export_import
    UNION ALL SELECT 'device_summary', NULL, idfv FROM device_summary
    UNION ALL SELECT 'device_hardware_match', NULL, idfv FROM device_hardware_match
    UNION ALL SELECT 'model_scores', user_id, idfv FROM model_scores
), marked AS (
    SELECT *, coalesce(CASE
        WHEN table_name IN ('cash_event_extract', 'entry_device_asof', 'entry_net_revenue')
            THEN user_id IN (SELECT requester FROM requests WHERE devices_stage IS NULL)
        WHEN table_name IN ('device_sessions', 'device_day', 'device_lifetime')
            THEN id IN (SELECT device FROM owned WHERE devices_stage IS NULL)
        WHEN table_name = 'hourly_export_import'
            THEN user_id IN (SELECT requester FROM requests WHERE account_stage IS NULL)
        ELSE id IN (SELECT device FROM owned WHERE ads_stage IS NULL) END, false) AS hit
    FROM built
)
SELECT table_name, user_id,
       CASE WHEN NOT hit THEN id
            WHEN table_name <> 'hourly_export_import' THEN '00000000-0000-0000-0000-000000000000'
       END AS identifier,
       count(*) AS row_count
FROM marked
WHERE NOT hit
   OR table_name IN ('entry_device_asof', 'entry_net_revenue', 'hourly_export_import', 'model_scores')
GROUP BY ALL
