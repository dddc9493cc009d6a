-- uses: days, ledger
WITH free_players AS (
    SELECT * FROM (
        SELECT user_id, start_time::DATE AS played FROM played_games
        EXCEPT SELECT user_id, event_day FROM ledger WHERE is_entry
    ) JOIN dim_users USING (user_id)
), first_games AS (
    SELECT min(finish_time)::DATE AS finished FROM played_games GROUP BY user_id
), depositing AS (
    SELECT event_day, sum(deposited) AS total FROM ledger WHERE is_deposit
    GROUP BY user_id, event_day
)
SELECT day AS event_day,
       (SELECT count(*) FROM dim_users
        WHERE if(guest_play_account IS NULL, createdate, guest_convert_date)::DATE = day)
           AS registrations,
       (SELECT count(guest_play_account) FROM dim_users WHERE createdate::DATE = day)
           AS guest_accounts,
       (SELECT count(*) FROM dim_users WHERE real_money_date::DATE = day) AS ftds,
       (SELECT count(*) FROM first_games WHERE finished = day) AS new_players,
       (SELECT count(DISTINCT user_id) FROM login_activity WHERE activity_date::DATE = day) AS daus,
       (SELECT count(DISTINCT user_id) FROM played_games WHERE start_time::DATE = day) AS daps,
       (SELECT count(real_money_date) FROM free_players WHERE played = day) AS cash_free_players,
       (SELECT count(*) FROM free_players
        WHERE played = day AND coalesce(real_money_date::DATE > played, true)) AS practice_players,
       count(DISTINCT user_id) FILTER (is_entry) AS umps, coalesce(sum(cash_fee), 0) AS cef,
       coalesce(sum(cash_fee - won), 0) AS nar, nar / nullif(cef, 0) AS margin,
       coalesce(sum(deposited), 0) AS deposits,
       count(DISTINCT user_id) FILTER (is_deposit) AS depositors,
       (SELECT count(*) FROM depositing d WHERE d.event_day = day AND total >= 100)
           AS depositors_100_plus,
       count(DISTINCT user_id) FILTER (trans_type = 'BONUS-CR' AND description LIKE '%CHUM%')
           AS promo_users
FROM days LEFT JOIN ledger ON ledger.event_day = day
WHERE day <= '2024-06-29'
GROUP BY day
