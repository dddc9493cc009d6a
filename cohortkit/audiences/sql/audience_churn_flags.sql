-- uses: churn_scores
SELECT user_id, if(category = 'low', 'Y', 'N') AS low_risk,
       if(category = 'medium', 'Y', 'N') AS medium_risk,
       if(category = 'high', 'Y', 'N') AS high_risk
FROM churn_scores JOIN dim_users USING (user_id)
WHERE predict_date = '2024-06-30' AND user_banned = 0 AND user_banned_date IS NULL
  AND last_login >= '2023-07-01'
