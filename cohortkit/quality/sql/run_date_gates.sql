-- uses: source_readiness_check
SELECT 'afternoon ' || source || ' on 2024-06-29' AS "check", has_afternoon AS valid
FROM source_readiness_check WHERE event_day = '2024-06-29'
UNION ALL
SELECT 'events_client on 2024-06-30', count(*) > 0 FROM events_client WHERE event_day = '2024-06-30'
UNION ALL
SELECT 'ad_partner_installs on 2024-06-29', count(*) > 0
FROM ad_partner_installs WHERE install_date::DATE = '2024-06-29'
UNION ALL
SELECT 'volume of devices on 2024-06-29',
       (count(DISTINCT idfv) FILTER (event_day = '2024-06-29')
        / nullif(count(DISTINCT idfv) FILTER (event_day = '2024-06-28'), 0) >= 0.9) IS TRUE
FROM events_client
UNION ALL
SELECT 'apps with events all day', count(*) >= 4
FROM (SELECT app_name FROM events_client WHERE event_day = '2024-06-29'
      GROUP BY ALL HAVING count(DISTINCT hour(event_time)) >= 20)
UNION ALL
SELECT 'apps with spend',
       count(DISTINCT coalesce(regexp_replace(upper(app), '[^A-Z0-9]', '', 'g'), 'UNKNOWN')) >= 4
FROM campaign_stats WHERE start_date = '2024-06-29'
