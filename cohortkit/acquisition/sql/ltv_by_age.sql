-- uses: ledger, first_logins, device_attribution
WITH margins AS (
    SELECT event_day, sum(cash_fee - won) / nullif(sum(cash_fee), 0) AS margin
    FROM ledger GROUP BY ALL
), in_app AS (
    SELECT user_id, createdate AS created FROM dim_users JOIN first_logins USING (user_id)
    WHERE activity_date::DATE = createdate::DATE AND platform_id > 2
), networks AS (
    SELECT user_id, network
    FROM in_app JOIN events_client USING (user_id) JOIN device_attribution USING (idfv)
    WHERE abs(epoch_us(event_time + INTERVAL 3 HOUR) - epoch_us(created)) <= 3600000000
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) = 1
), daily AS (
    SELECT user_id, event_day, sum(cash_fee) AS cef FROM ledger WHERE is_entry GROUP BY ALL
)
SELECT user_id, event_day, event_day - createdate::DATE AS days_since_reg,
       event_day - real_money_date::DATE AS days_since_ftd, cef, margin, cef * margin AS nar,
       if(created IS NULL, 'DESKTOP', 'APP') AS reg_platform, network,
       CASE WHEN network = 'UNATTRIBUTED' THEN 'Unattributed' WHEN network = 'EMBERLINK' THEN 'CRM'
            WHEN network IS NOT NULL THEN 'Paid' END AS ua_source
FROM daily JOIN dim_users USING (user_id) JOIN margins USING (event_day)
LEFT JOIN in_app USING (user_id) LEFT JOIN networks USING (user_id)
