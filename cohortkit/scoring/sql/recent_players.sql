-- Per predict date, everyone who played in the 30 days before it, with a few of their features.
WITH periods AS (
    SELECT predict_date, predict_date - 30 AS began
    FROM unnest([DATE '2024-05-01', DATE '2024-06-01', DATE '2024-06-02']) AS days(predict_date)
), play AS (
    SELECT predict_date, user_id, min(start_time)::DATE - min(createdate)::DATE AS account_age,
           predict_date - max(start_time)::DATE AS recency_days,
           count(DISTINCT start_time::DATE) AS days_played, count(*) AS games,
           count(*) FILTER (fee > 0) AS paid_games
    FROM periods JOIN played_games ON start_time >= began AND start_time < predict_date
    JOIN dim_users USING (user_id) LEFT JOIN tournaments USING (tournament_id)
    GROUP BY predict_date, user_id
), booked AS (
    SELECT predict_date, user_id, count(amount) FILTER (trans_type = 'DEPOSIT') AS deposits,
           sum(amount) FILTER (trans_type = 'DEPOSIT') AS paid_in,
           sum(amount) FILTER (trans_type IN ('SIGNUP', 'WINNINGS')) AS won
    FROM periods JOIN internal_transactions ON trans_date >= began AND trans_date < predict_date
    GROUP BY ALL
)
SELECT p.*, coalesce(deposits, 0) AS deposit_count, coalesce(paid_in, 0)::DOUBLE AS deposit_amount,
       coalesce(won, 0)::DOUBLE AS net,
       EXISTS (FROM events_client e WHERE e.user_id = p.user_id AND event_time < p.predict_date)::INT
           AS has_app
FROM play p LEFT JOIN booked USING (predict_date, user_id)
