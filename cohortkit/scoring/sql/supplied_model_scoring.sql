-- uses: recent_players
WITH models(predict_date, model_version, least_age, low_edge, medium_edge) AS (
    VALUES (DATE '2024-05-01', 1, 90, 0.3, 0.7), (DATE '2024-06-01', 2, 30, 0.25, 0.5),
           (DATE '2024-06-02', 3, 30, 0.25, 0.5)
), parts AS (
    SELECT *, 0.08 * recency_days - 0.2 * days_played - 0.3 * has_app AS z,
           if(recency_days > 7, 0.875, if(days_played > 3, 0.125, 0.375)) AS by_play,
           if(deposit_amount > 20, 0.125, if(paid_games > 0, 0.375, 0.625)) AS by_money
    FROM recent_players JOIN models USING (predict_date) WHERE account_age >= least_age
)
SELECT predict_date, user_id, model_version,
       [1 / (1 + exp(-z)), (by_play + by_money) / 2, by_play][model_version] AS p_churn,
       if(p_churn <= low_edge, 'low', if(p_churn <= medium_edge, 'medium', 'high')) AS category
FROM parts
