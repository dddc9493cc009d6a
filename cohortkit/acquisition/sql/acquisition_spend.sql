-- uses: report_keys, device_attribution
WITH cohorts AS (
    SELECT d.network, install_day,
           if(d.network IN ('DUNEMARKSEARCH', 'CLIPWAVE'), coalesce(request_adgroup, ''),
              report_key) AS spend_key,
           if(d.network IN ('DUNEMARKSEARCH', 'CLIPWAVE'), 'ad_group', 'report_key') AS route,
           count(*) AS installs
    FROM device_attribution d JOIN report_keys USING (idfv)
    GROUP BY ALL
)
SELECT c.*, sum(adn_cost) AS cost, sum(adn_clicks)::BIGINT AS ad_clicks,
       sum(adn_impressions)::BIGINT AS impressions
FROM cohorts c
LEFT JOIN report_keys s ON source = 'spend' AND s.network = c.network AND day = install_day
    AND spend_key = if(route = 'ad_group', adn_sub_campaign_id, report_key)
GROUP BY ALL
