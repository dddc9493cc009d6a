-- uses: churn_features, may_sessions, ledger
WITH play AS (
    SELECT v.user_id, count(game_id) AS past_games,
           count(DISTINCT tournament_id) AS past_tournaments,
           count(*) FILTER (fee = 0) AS past_free_games,
           count(*) FILTER (fee > 0) AS past_paid_games,
           count(DISTINCT ttemplate_id) AS past_templates
    FROM churn_features v
    LEFT JOIN played_games g
        ON g.user_id = v.user_id AND DATE '2024-05-02' - start_time::DATE BETWEEN 1 AND 90
    LEFT JOIN tournaments USING (tournament_id)
    GROUP BY ALL
), sittings AS (
    SELECT p.*, avg(seconds) AS avg_session_seconds, min(seconds) AS min_session_seconds,
           max(seconds) AS max_session_seconds
    FROM play p JOIN may_sessions USING (user_id) GROUP BY ALL
), past AS (
    SELECT *, DATE '2024-06-01' - event_day AS ago, trans_type = 'DEPOSIT' AS pays_in,
           trans_type = 'WITHDRAWAL' AS pays_out, is_entry AND channel = 'app' AS in_app
    FROM ledger WHERE event_day < '2024-06-01'
)
SELECT s.*, coalesce(min(ago) FILTER (pays_in), -999) AS lifetime_deposit_recency_days,
       count(*) FILTER (pays_in) AS lifetime_deposit_count,
       sum(if(pays_in, deposited, 0)) AS lifetime_deposit_amount,
       coalesce(min(ago) FILTER (pays_out), -999) AS lifetime_withdrawal_recency_days,
       count(*) FILTER (pays_out) AS lifetime_withdrawal_count,
       sum(if(pays_out, withdrawn, 0)) AS lifetime_withdrawal_amount,
       coalesce(min(ago) FILTER (in_app), -999) AS app_entry_recency_days,
       count(*) FILTER (in_app) AS app_entry_count, sum(if(in_app, cash_fee, 0)) AS app_entry_amount,
       coalesce(sum(cash_fee), 0) AS lifetime_cef,
       coalesce(sum(won - cash_fee), 0) AS lifetime_net_winnings,
       sum(if(ago <= 30, won - cash_fee, 0)) AS net_winnings,
       coalesce(first(balance ORDER BY trans_date, int_trans_id) FILTER (ago <= 30), 0)
           AS first_balance
FROM sittings s LEFT JOIN past USING (user_id)
GROUP BY ALL
