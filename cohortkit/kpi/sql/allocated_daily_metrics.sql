-- uses: days, ledger
WITH logins AS (
    SELECT user_id, activity_date::DATE AS seen, if(platform_id >= 3, 'app', 'web') AS used
    FROM login_activity WHERE platform_id >= 1
)
SELECT product, day AS event_day,
       sum(if((channel = 'app') = (product = 'app'), cash_fee, 0)) AS cef,
       count(DISTINCT user_id) FILTER (is_entry AND (channel = 'app') = (product = 'app'))
           AS payers,
       coalesce(cef * sum(cash_fee - won) / nullif(sum(cash_fee), 0), 0) AS bookings,
       (SELECT count(DISTINCT user_id) FROM logins WHERE used = product AND seen = day)
           AS daily_active_users,
       (SELECT count(DISTINCT user_id) FROM logins
        WHERE used = product AND seen BETWEEN day - 29 AND day) AS monthly_active_users
FROM (SELECT day, unnest(['app', 'web']) AS product FROM days WHERE day <= '2024-06-29')
LEFT JOIN ledger ON ledger.event_day = day
GROUP BY product, day
