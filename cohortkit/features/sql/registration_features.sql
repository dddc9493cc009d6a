-- uses: ledger
WITH games AS (
    SELECT user_id, start_time::DATE - createdate::DATE AS age, fee, purse,
           if(fee > 0, fee, NULL) AS paid
    FROM played_games JOIN dim_users USING (user_id) LEFT JOIN tournaments USING (tournament_id)
), play AS (
    SELECT user_id, count(DISTINCT age) AS days_played, min(age) + 1 AS first_played,
           max(age) + 1 AS last_played, count(*) FILTER (fee = 0 AND purse = 0) AS no_payout_games,
           count(*) FILTER (fee = 0 AND purse > 0) AS free_games, count(paid) AS paid_games,
           max(paid) AS max_fee, avg(paid) AS avg_fee, median(paid::DOUBLE) AS median_fee,
           var_samp(paid) AS var_fee
    FROM games WHERE age BETWEEN 0 AND 6 GROUP BY ALL
), booked AS (
    SELECT user_id, sum(cash_fee) AS cef, sum(won - cash_fee) AS net_winnings,
           last(l.balance ORDER BY trans_date, int_trans_id) AS last_balance
    FROM ledger l JOIN dim_users USING (user_id)
    WHERE event_day - createdate::DATE BETWEEN 0 AND 6 GROUP BY ALL
), flags AS (
    SELECT user_id, (user_banned_date::DATE - createdate::DATE BETWEEN 0 AND 6)::INT AS is_banned,
           (user_id IN (SELECT user_id FROM games WHERE age BETWEEN 7 AND 44))::INT AS retained
    FROM dim_users
)
SELECT coalesce(COLUMNS(*), 0) AS "\0"
FROM (FROM play FULL JOIN booked USING (user_id) FULL JOIN flags USING (user_id))
