-- uses: report_keys
SELECT report_key, app_clean, network, platform_clean, day AS start_date, sum(adn_cost) AS cost,
       sum(adn_impressions)::BIGINT AS impressions, sum(adn_clicks)::BIGINT AS ad_clicks,
       sum(adn_installs)::BIGINT AS reported_installs
FROM report_keys
WHERE source = 'spend'
GROUP BY ALL
