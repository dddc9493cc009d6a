-- uses: device_summary, placements, install_type
SELECT install_day, app_name, platform, network, campaign_id,
       campaign_name, site_id, request_adgroup, country_code, device_model,
       user_id IS NOT NULL AS registered, count(*) AS installs,
       sum(todate_bookings) AS todate_bookings, sum(todate_payer)::BIGINT AS todate_payers,
       max(last_active_day) AS last_active_day,
       sum(COLUMNS('^day\d+_bookings$')) AS "\0",
       sum(COLUMNS('^day\d+_payer$'))::BIGINT AS "\0s",
       sum(COLUMNS('^day\d+_retained$'))::BIGINT AS "\0"
FROM device_summary JOIN placements USING (idfv)
LEFT JOIN install_type USING (idfv) LEFT JOIN dim_users ON user_id = first_user_id
GROUP BY ALL
