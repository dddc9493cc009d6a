-- uses: identified_records
SELECT app_name, platform, r['impression_id'] AS impression_id,
       try_strptime(r['impression_date_adjusted'], '%Y-%m-%d %H:%M:%S')
           AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles' AS impression_date,
       replace(left(r['impression_network_name'], 80), ',', '') AS network_name,
       replace(left(r['impression_campaign_name'], 80), ',', '') AS campaign_name,
       left(r['impression_site'], 512) AS site_id,
       r['impression_original_request.ip_address'] AS origination_ip,
       r['impression_original_request.meta_data.user_country'] AS user_country_code, synthetic_id
FROM identified_records
WHERE feed = 'impression'
