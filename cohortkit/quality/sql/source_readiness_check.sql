-- uses: days
WITH arrivals AS (
    SELECT 'events_client' AS source, user_id, event_time AS moment FROM events_client
    UNION ALL SELECT 'internal_transactions', user_id, trans_date FROM internal_transactions
    UNION ALL SELECT 'played_games', user_id, start_time FROM played_games
    UNION ALL SELECT 'login_activity', user_id, activity_date FROM login_activity
    UNION ALL SELECT 'dim_users', user_id, createdate FROM dim_users
), daily AS (
    SELECT source AS origin, moment::DATE AS dated, count(*) AS n,
           count(DISTINCT user_id) AS people, bool_or(moment::TIME >= '12:00:00') AS late
    FROM arrivals GROUP BY ALL
), grid AS (
    SELECT day, unnest(['events_client', 'internal_transactions', 'played_games', 'login_activity',
                        'dim_users']) AS source
    FROM days WHERE day >= '2023-10-02'
)
SELECT source, day AS event_day, coalesce(d.n, 0) AS row_count, coalesce(d.people, 0) AS users,
       coalesce(d.late, false) AS has_afternoon, users / nullif(p.people, 0) AS ratio,
       coalesce(f.people > 1, false) AS next_day_begun,
       coalesce(has_afternoon AND next_day_begun AND ratio >= 0.9, false) AS ready
FROM grid
LEFT JOIN daily d ON d.origin = source AND d.dated = day
LEFT JOIN daily p ON p.origin = source AND p.dated = day - 1
LEFT JOIN daily f ON f.origin = source AND f.dated = day + 1
