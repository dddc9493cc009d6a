-- uses: device_attribution, entry_net_revenue, entry_device_asof, distinct_events, device_day
WITH facts AS (
    SELECT idfv, close_time::DATE AS day, 'bookings' AS kind, entry_nar AS value
    FROM entry_net_revenue
    UNION ALL SELECT idfv, entry_time::DATE, 'cef', cef FROM entry_device_asof
    UNION ALL SELECT idfv, entry_time::DATE, channel, cef FROM entry_device_asof
    UNION ALL SELECT idfv, event_day, event_name, coalesce(num_attr1, 0) FROM distinct_events
              WHERE event_name IN ('cashDeposit', 'cashWithdrawal')
    UNION ALL SELECT idfv, event_day, 'active', 0 FROM device_day
), aged AS (
    SELECT *, day - install_day AS age FROM device_attribution LEFT JOIN facts USING (idfv)
)
SELECT idfv, app_name, platform, install_day, network, campaign_id,
       max(day) FILTER (kind = 'active') AS last_active_day,
       sum(if(kind = 'bookings', value, 0)) AS todate_bookings,
       max(if(kind = 'bookings', 1, 0)) AS todate_payer,
       sum(if(kind = 'cef', value, 0)) AS todate_cef,
       sum(if(kind = 'cashDeposit', value, 0)) AS todate_deposits,
       sum(if(kind = 'cashWithdrawal', value, 0)) AS todate_withdrawals,
       sum(if(kind = 'bookings' AND age <= 1, value, 0)) AS day1_bookings,
       sum(if(kind = 'bookings' AND age <= 3, value, 0)) AS day3_bookings,
       sum(if(kind = 'bookings' AND age <= 7, value, 0)) AS day7_bookings,
       sum(if(kind = 'bookings' AND age <= 14, value, 0)) AS day14_bookings,
       sum(if(kind = 'bookings' AND age <= 30, value, 0)) AS day30_bookings,
       sum(if(kind = 'bookings' AND age <= 90, value, 0)) AS day90_bookings,
       sum(if(kind = 'bookings' AND age <= 180, value, 0)) AS day180_bookings,
       max(if(kind = 'bookings' AND age <= 1, 1, 0)) AS day1_payer,
       max(if(kind = 'bookings' AND age <= 3, 1, 0)) AS day3_payer,
       max(if(kind = 'bookings' AND age <= 7, 1, 0)) AS day7_payer,
       max(if(kind = 'bookings' AND age <= 14, 1, 0)) AS day14_payer,
       max(if(kind = 'bookings' AND age <= 30, 1, 0)) AS day30_payer,
       max(if(kind = 'bookings' AND age <= 90, 1, 0)) AS day90_payer,
       max(if(kind = 'bookings' AND age <= 180, 1, 0)) AS day180_payer,
       sum(if(kind = 'cef' AND age <= 1, value, 0)) AS day1_cef,
       sum(if(kind = 'cef' AND age <= 3, value, 0)) AS day3_cef,
       sum(if(kind = 'cef' AND age <= 7, value, 0)) AS day7_cef,
       sum(if(kind = 'cef' AND age <= 14, value, 0)) AS day14_cef,
       sum(if(kind = 'cef' AND age <= 30, value, 0)) AS day30_cef,
       sum(if(kind = 'cef' AND age <= 90, value, 0)) AS day90_cef,
       sum(if(kind = 'cef' AND age <= 180, value, 0)) AS day180_cef,
       sum(if(kind = 'cashDeposit' AND age <= 1, value, 0)) AS day1_deposits,
       sum(if(kind = 'cashDeposit' AND age <= 3, value, 0)) AS day3_deposits,
       sum(if(kind = 'cashDeposit' AND age <= 7, value, 0)) AS day7_deposits,
       sum(if(kind = 'cashDeposit' AND age <= 14, value, 0)) AS day14_deposits,
       sum(if(kind = 'cashDeposit' AND age <= 30, value, 0)) AS day30_deposits,
       sum(if(kind = 'cashDeposit' AND age <= 90, value, 0)) AS day90_deposits,
       sum(if(kind = 'cashDeposit' AND age <= 180, value, 0)) AS day180_deposits,
       sum(if(kind = 'cashWithdrawal' AND age <= 1, value, 0)) AS day1_withdrawals,
       sum(if(kind = 'cashWithdrawal' AND age <= 3, value, 0)) AS day3_withdrawals,
       sum(if(kind = 'cashWithdrawal' AND age <= 7, value, 0)) AS day7_withdrawals,
       sum(if(kind = 'cashWithdrawal' AND age <= 14, value, 0)) AS day14_withdrawals,
       sum(if(kind = 'cashWithdrawal' AND age <= 30, value, 0)) AS day30_withdrawals,
       sum(if(kind = 'cashWithdrawal' AND age <= 90, value, 0)) AS day90_withdrawals,
       sum(if(kind = 'cashWithdrawal' AND age <= 180, value, 0)) AS day180_withdrawals,
       max(if(kind = 'active' AND age = 1, 1, 0)) AS day1_retained,
       max(if(kind = 'active' AND age = 3, 1, 0)) AS day3_retained,
       max(if(kind = 'active' AND age = 7, 1, 0)) AS day7_retained,
       max(if(kind = 'active' AND age = 14, 1, 0)) AS day14_retained,
       max(if(kind = 'active' AND age = 30, 1, 0)) AS day30_retained,
       max(if(kind = 'active' AND age = 90, 1, 0)) AS day90_retained,
       max(if(kind = 'active' AND age = 180, 1, 0)) AS day180_retained,
       sum(if(kind = 'desktop' AND age <= 30, value, 0)) AS day30_cef_desktop,
       sum(if(kind = 'moweb' AND age <= 30, value, 0)) AS day30_cef_moweb,
       sum(if(kind = 'app' AND age <= 30, value, 0)) AS day30_cef_app
FROM aged
GROUP BY ALL
