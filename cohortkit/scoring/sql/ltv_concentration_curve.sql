-- uses: value_scores
SELECT days_observation, days_horizon, idfv, score, row_number() OVER falling AS value_rank,
       sum(score) OVER falling / nullif(sum(score) OVER horizon, 0) AS cumulative_share
FROM value_scores
WINDOW horizon AS (PARTITION BY days_observation, days_horizon),
       falling AS (PARTITION BY days_observation, days_horizon ORDER BY score DESC, idfv)
