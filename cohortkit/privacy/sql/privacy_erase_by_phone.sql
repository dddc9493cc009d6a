-- uses: casual_purchase_cohorts, device_first_source, resolve_installs, device_id_map
-- uses: click_report_import, impression_report_import
WITH requesters AS (
    SELECT user_id FROM dim_users WHERE erasure.status = 'initiated' AND erasure.ads_stage IS NULL
), erased_phones AS (
    SELECT id FROM device_id_map
    WHERE id_type = 'synthetic_id' AND idfv <> '00000000-0000-0000-0000-000000000000'
      AND idfv IN (SELECT idfv FROM events_client JOIN requesters USING (user_id))
), by_phone(table_name, phone, identifier) AS (
    SELECT 'casual_purchase_cohorts', synthetic_id, NULL FROM casual_purchase_cohorts
    UNION ALL SELECT 'device_first_source', synthetic_id, NULL FROM device_first_source
    UNION ALL SELECT 'resolve_installs', synthetic_id, ad_partner_id FROM resolve_installs
    UNION ALL SELECT 'click_report_import', synthetic_id, coalesce(idfa, idfv, android_id, adid)
              FROM click_report_import
    UNION ALL SELECT 'impression_report_import', synthetic_id, origination_ip
              FROM impression_report_import
), marked AS (
    SELECT *, coalesce(phone IN (FROM erased_phones), false) AS hit FROM by_phone
    UNION ALL
    SELECT 'events_client', synthetic_id, coalesce(android_id, install_id),
           coalesce(user_id IN (FROM requesters), false)
    FROM events_client
)
SELECT table_name, if(hit, NULL, phone) AS synthetic_id, count(*) AS row_count,
       count(identifier) FILTER (NOT hit) AS identified_rows
FROM marked
WHERE NOT (hit AND table_name IN ('casual_purchase_cohorts', 'device_first_source'))
GROUP BY ALL
