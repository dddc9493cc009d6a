-- uses: may_games, may_sessions
WITH play AS (
    SELECT user_id, count(DISTINCT start_time::DATE) AS days_played,
           DATE '2024-06-01' - max(start_time)::DATE AS recency_days, count(*) AS games,
           count(DISTINCT tournament_id) AS tournaments, count(*) FILTER (fee = 0) AS free_games,
           count(*) FILTER (fee > 0) AS paid_games, min(start_time)::DATE AS first_day
    FROM may_games LEFT JOIN tournaments USING (tournament_id) GROUP BY ALL
), booked AS (
    SELECT user_id, count(amount) FILTER (trans_type = 'DEPOSIT') AS deposits,
           sum(amount) FILTER (trans_type = 'DEPOSIT') AS paid_in,
           sum(amount) FILTER (trans_type = 'WITHDRAWAL') AS paid_out,
           last(balance ORDER BY trans_date, int_trans_id) AS left_over
    FROM internal_transactions
    WHERE trans_date >= '2024-05-02' AND trans_date < '2024-06-01' GROUP BY ALL
), sittings AS (
    SELECT user_id, count(*) AS sessions, sum(seconds)::BIGINT AS session_seconds
    FROM may_sessions GROUP BY ALL
)
SELECT p.* EXCLUDE (first_day), coalesce(deposits, 0) AS deposit_count,
       coalesce(paid_in, 0) AS deposit_amount, coalesce(paid_out, 0) AS withdrawal_amount,
       coalesce(left_over, 0) AS last_balance, sessions, session_seconds,
       EXISTS (FROM events_client e WHERE e.user_id = p.user_id AND event_time < '2024-06-01')::INT
           AS has_app,
       if(country IS NULL, 0, coalesce(list_position(['US', 'CA', 'GB', 'AU'], country), -1))
           AS country_code,
       1 - EXISTS (FROM played_games g WHERE g.user_id = p.user_id
                   AND start_time >= '2024-06-01' AND start_time < '2024-07-01')::INT AS churned
FROM play p JOIN dim_users USING (user_id) JOIN sittings USING (user_id)
LEFT JOIN booked USING (user_id)
WHERE first_day - createdate::DATE >= 90
