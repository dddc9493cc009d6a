-- uses: ledger
SELECT user_id, event_day + 11 AS alert_day, count(amount) FILTER (is_deposit) AS deposits,
       sum(deposited) AS deposit_amount, username, advertiser_id, user_banned_date
FROM dim_users u JOIN ledger USING (user_id)
WHERE event_day = real_money_date::DATE AND event_day + 11 <= '2024-06-30' AND NOT EXISTS (
    FROM played_games g
    WHERE g.user_id = u.user_id AND start_time::DATE - real_money_date::DATE BETWEEN 0 AND 10
)
GROUP BY ALL
