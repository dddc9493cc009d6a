-- uses: value_scores, distinct_events
WITH paid AS (
    SELECT s.idfv, score, coalesce(sum(num_attr1), 0) AS observed
    FROM value_scores s
    LEFT JOIN distinct_events e ON e.idfv = s.idfv AND event_name IN ('iapPurchase', 'cashDeposit')
        AND event_day - install_date BETWEEN 0 AND 6
    WHERE days_observation = 7 AND days_horizon = 90
    GROUP BY ALL
)
SELECT idfv, observed, observed + greatest(0, score + 0.75 * observed) AS raw_prediction,
       raw_prediction - quantile_cont(raw_prediction, 0.001) OVER () AS predicted_revenue
FROM paid
