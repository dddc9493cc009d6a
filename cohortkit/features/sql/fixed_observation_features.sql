-- uses: first_events, device_sessions, ledger
WITH spans AS (
    SELECT idfv, n_days, event_time AS began, event_time + to_days(n_days) AS ended
    FROM first_events, unnest([3, 7, 14, 30, 60]) AS lengths(n_days)
    WHERE ended < '2024-06-30'
), sittings AS (
    SELECT idfv, n_days, count(*) AS sessions, sum(duration_s)::BIGINT AS session_seconds,
           max(duration_s) AS max_session_seconds
    FROM spans JOIN device_sessions USING (idfv) WHERE start_ts BETWEEN began AND ended GROUP BY ALL
), seen AS (
    SELECT DISTINCT spans.*, user_id FROM spans JOIN events_client USING (idfv)
    WHERE event_time BETWEEN began AND ended AND user_id IS NOT NULL
), play AS (
    SELECT s.*, count(*) FILTER (start_time BETWEEN began AND ended) AS played
    FROM seen s LEFT JOIN played_games USING (user_id) GROUP BY ALL
), paying AS (
    SELECT p.*, count(trans_date) AS deposits, sum(deposited) AS paid, min(trans_date) AS first_paid
    FROM play p LEFT JOIN ledger l
        ON l.user_id = p.user_id AND is_deposit AND trans_date BETWEEN began AND ended
    GROUP BY ALL
), people AS (
    SELECT idfv, n_days, count(*) AS users, max(played) AS games, max(deposits) AS deposit_count,
           max(coalesce(paid, 0)) AS deposit_amount,
           min(epoch_us(first_paid) - epoch_us(began)) / 3.6e9 AS hours
    FROM paying GROUP BY ALL
)
SELECT idfv, n_days, coalesce(COLUMNS(* EXCLUDE (idfv, n_days, began, ended, hours)), 0) AS "\0",
       hours AS first_deposit_hours
FROM spans LEFT JOIN sittings USING (idfv, n_days) LEFT JOIN people USING (idfv, n_days)
