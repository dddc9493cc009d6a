-- uses: value_scores
SELECT install_date, days_observation, days_horizon, count(*) AS devices, avg(score) AS mean_score,
       quantile_cont(score, 0.01) AS p01, quantile_cont(score, 0.025) AS p025,
       quantile_cont(score, 0.05) AS p05, quantile_cont(score, 0.25) AS p25,
       quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.75) AS p75,
       quantile_cont(score, 0.95) AS p95, quantile_cont(score, 0.975) AS p975,
       quantile_cont(score, 0.99) AS p99
FROM value_scores
GROUP BY ALL
