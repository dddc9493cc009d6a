-- uses: days, distinct_events
WITH grid AS (
    SELECT * FROM (SELECT DISTINCT app_name AS app FROM events_client), days
    WHERE day <= '2024-06-29'
), active AS (
    SELECT DISTINCT app_name, idfv, event_day AS seen,
           min(event_day) OVER (PARTITION BY app_name, idfv) AS installed
    FROM events_client WHERE idfv IS NOT NULL
), payments AS (
    SELECT app_name AS app, event_day AS day, sum(num_attr1) AS paid, count(DISTINCT idfv) AS paying
    FROM distinct_events WHERE event_name IN ('iapPurchase', 'cashDeposit') GROUP BY ALL
)
SELECT app AS app_name, day AS event_day, count(*) FILTER (seen = day) AS daily_active_users,
       count(DISTINCT idfv) AS monthly_active_users, count(*) FILTER (installed = day) AS installs,
       coalesce(paid, 0) AS bookings, coalesce(paying, 0) AS payers,
       count(DISTINCT idfv) FILTER (installed = day - 1) AS day1_installs,
       count(*) FILTER (installed = day - 1 AND seen = day) AS day1_retained,
       count(DISTINCT idfv) FILTER (installed = day - 7) AS day7_installs,
       count(*) FILTER (installed = day - 7 AND seen = day) AS day7_retained,
       (SELECT count(DISTINCT idfv) FROM active a WHERE a.app_name = app AND a.installed = day - 30)
           AS day30_installs,
       count(*) FILTER (installed = day - 30 AND seen = day) AS day30_retained
FROM grid
LEFT JOIN payments USING (app, day)
LEFT JOIN active ON active.app_name = app AND seen BETWEEN day - 29 AND day
GROUP BY app, day, paid, paying
