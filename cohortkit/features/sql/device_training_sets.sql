-- uses: first_events
WITH spans AS (
    SELECT idfv, event_time AS began, event_time + INTERVAL 7 DAY AS ended FROM first_events
    WHERE ended < '2024-06-30'
), players AS (
    SELECT DISTINCT spans.*, user_id FROM spans JOIN events_client USING (idfv)
    WHERE event_time <= ended
), booked AS (
    SELECT idfv, sum(amount) FILTER (trans_type = 'WINNINGS') AS won,
           sum(amount) FILTER (trans_type = 'SIGNUP') AS paid
    FROM players JOIN internal_transactions USING (user_id)
    WHERE trans_date BETWEEN began - INTERVAL 365 DAY AND ended GROUP BY ALL
), priced AS (
    SELECT * FROM players JOIN played_games USING (user_id) JOIN tournaments USING (tournament_id)
    WHERE start_time <= ended
), counted AS (
    SELECT idfv, count(*) FILTER (purse = 0) AS without_purse,
           count(*) FILTER (fee = 0 AND purse > 0) AS without_fee,
           count(*) FILTER (fee > 0 AND purse > 0) AS with_fee
    FROM priced WHERE start_time >= began - INTERVAL 90 DAY GROUP BY ALL
), fees AS (
    SELECT idfv, DATE '2024-02-01' AS training_start, max(fee) AS max_fee, avg(fee) AS avg_fee,
           median(fee::DOUBLE) AS median_fee, var_samp(fee) AS var_fee
    FROM priced WHERE start_time >= began - INTERVAL 270 DAY AND fee > 0 AND purse > 0 GROUP BY idfv
)
SELECT training_start, idfv, coalesce(won, 0) AS total_winnings, coalesce(paid, 0) AS total_signups,
       total_winnings + total_signups AS net_winnings, coalesce(without_purse, 0) AS no_payout_games,
       coalesce(without_fee, 0) AS free_games, coalesce(with_fee, 0) AS paid_games,
       max_fee, avg_fee, median_fee, var_fee
FROM spans JOIN (VALUES (DATE '2023-10-01'), (DATE '2024-02-01')) AS starts(training_start)
    ON began >= training_start
LEFT JOIN booked USING (idfv) LEFT JOIN counted USING (idfv)
LEFT JOIN fees USING (idfv, training_start)
