-- uses: identified_records
SELECT app_name, platform, r['click_id'] AS click_id,
       try_strptime(r['click_date_adjusted'], '%Y-%m-%d %H:%M:%S') AS click_date,
       replace(left(r['click_network_name'], 80), '`', '') AS network_name,
       replace(left(r['click_campaign_name'], 80), '`', '') AS campaign_name,
       idfa, idfv, android_id, adid, synthetic_id
FROM identified_records
WHERE feed = 'click'
