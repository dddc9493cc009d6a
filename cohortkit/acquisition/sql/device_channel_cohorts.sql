-- uses: device_attribution, entry_net_revenue, entry_device_asof, distinct_events
WITH grid AS (
    SELECT idfv, horizon, install_day + horizon AS last_day
    FROM device_attribution, unnest([1, 2, 3, 7, 14, 30, 60, 90, 180, 360, 540, 735]) AS h(horizon)
), booked AS (
    SELECT g.idfv, horizon,
           coalesce(sum(entry_nar) FILTER (channel = 'desktop'), 0) AS bookings_desktop,
           coalesce(sum(entry_nar) FILTER (channel = 'moweb'), 0) AS bookings_moweb,
           coalesce(sum(entry_nar) FILTER (channel = 'app'), 0) AS bookings_app,
           max(if(channel = 'desktop', 1, 0)) AS payer_desktop,
           max(if(channel = 'moweb', 1, 0)) AS payer_moweb,
           max(if(channel = 'app', 1, 0)) AS payer_app
    FROM grid g LEFT JOIN entry_net_revenue r ON r.idfv = g.idfv AND close_time::DATE <= last_day
    GROUP BY ALL
), entered AS (
    SELECT g.idfv, horizon,
           coalesce(sum(cef) FILTER (channel = 'desktop'), 0) AS cef_desktop,
           coalesce(sum(cef) FILTER (channel = 'moweb'), 0) AS cef_moweb,
           coalesce(sum(cef) FILTER (channel = 'app'), 0) AS cef_app,
           max(if(channel = 'desktop', 1, 0)) AS entrant_desktop,
           max(if(channel = 'moweb', 1, 0)) AS entrant_moweb,
           max(if(channel = 'app', 1, 0)) AS entrant_app
    FROM grid g LEFT JOIN entry_device_asof e ON e.idfv = g.idfv AND entry_time::DATE <= last_day
    GROUP BY ALL
), deposited AS (
    SELECT g.idfv, horizon, count(event_id) AS deposit_count, sign(deposit_count)::INT AS depositor,
           min(event_time) AS first_deposit, max(event_time) AS last_deposit
    FROM grid g LEFT JOIN distinct_events e
        ON e.idfv = g.idfv AND event_name = 'cashDeposit' AND event_day <= last_day
    GROUP BY g.idfv, horizon
), withdrawn AS (
    SELECT g.idfv, horizon, count(event_id) AS withdrawal_count, sign(withdrawal_count)::INT AS withdrawer,
           min(event_time) AS first_withdrawal, max(event_time) AS last_withdrawal
    FROM grid g LEFT JOIN distinct_events e
        ON e.idfv = g.idfv AND event_name = 'cashWithdrawal' AND event_day <= last_day
    GROUP BY g.idfv, horizon
)
FROM booked NATURAL JOIN entered NATURAL JOIN deposited NATURAL JOIN withdrawn
