-- uses: recent_players
WITH players AS (
    SELECT * FROM recent_players WHERE predict_date = '2024-06-01' AND account_age >= 0
), vectors(user_id, cluster_type, point, centres) AS (
    SELECT user_id, 'positive_net_winnings', [(ln(1 + abs(net)) - 2) / 1.5], [[-1.0], [0], [1]]
    FROM players WHERE net > 0
    UNION ALL
    SELECT user_id, 'negative_net_winnings', [ln(1 + abs(net)) / 6], [[0.2], [0.5], [0.8]]
    FROM players WHERE net < 0
    UNION ALL
    SELECT user_id, 'deposits',
           [(deposit_count - 1) / 9, ((ln(1 + abs(deposit_amount)) - 3) / 1.25 + 2) / 5],
           [[0, 0.3], [0.1, 0.55], [0.5, 0.8]]
    FROM players WHERE deposit_amount > 0
    UNION ALL
    SELECT user_id, 'engagement', [(recency_days - 1) / 29, ln(1 + games) - 2],
           [[0.7, -1], [0.3, 0], [0.1, 1.5]]
    FROM players
)
SELECT user_id, cluster_type, DATE '2024-06-01' AS predict_date,
       first(['low', 'medium', 'high'][n] ORDER BY list_distance(point, centres[n]::DOUBLE[]), n)
           AS cluster
FROM vectors, range(1, 4) AS numbers(n)
GROUP BY user_id, cluster_type
