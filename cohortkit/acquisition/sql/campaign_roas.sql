-- uses: device_summary
SELECT install_day, app_name, platform, network, campaign_id, count(*) AS installs,
       sum(todate_bookings) AS todate_bookings, sum(todate_payer)::BIGINT AS todate_payers,
       max(last_active_day) AS last_active_day,
       sum(COLUMNS('^day\d+_bookings$')) AS "\0",
       sum(COLUMNS('^day\d+_payer$'))::BIGINT AS "\0s",
       sum(COLUMNS('^day\d+_retained$'))::BIGINT AS "\0"
FROM device_summary
GROUP BY ALL
