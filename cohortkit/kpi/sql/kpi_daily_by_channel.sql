-- uses: days, ledger, numbered_deposits, first_logins
WITH grid AS (
    SELECT day AS event_day, channel, code
    FROM days, (VALUES ('desktop', 1), ('moweb', 2), ('app', 3)) AS channels(channel, code)
    WHERE day <= '2024-06-29'
)
SELECT g.event_day, g.channel,
       (SELECT count(DISTINCT user_id) FROM login_activity
        WHERE activity_date::DATE = g.event_day AND if(platform_id > 3, 3, platform_id) = code)
           AS daus,
       (SELECT count(*) FROM dim_users JOIN first_logins USING (user_id)
        WHERE if(guest_play_account IS NULL, createdate, guest_convert_date)::DATE = g.event_day
          AND if(platform_id > 3, 3, platform_id) = code) AS registrations,
       count(*) FILTER (is_entry) AS signups, count(DISTINCT user_id) FILTER (is_entry) AS umps,
       coalesce(sum(cash_fee), 0) AS cef, coalesce(sum(play_fee), 0) AS pef,
       coalesce(sum(bonus_fee), 0) AS bbef, coalesce(sum(deposited), 0) AS deposits,
       count(DISTINCT user_id) FILTER (is_deposit) AS depositors,
       (SELECT count(*) FROM numbered_deposits d
        WHERE deposit_no = 1 AND d.event_day = g.event_day AND d.channel = g.channel) AS ftds,
       coalesce(sum(withdrawn), 0) AS withdrawals
FROM grid g LEFT JOIN ledger USING (event_day, channel)
GROUP BY g.event_day, g.channel, code
