-- uses: churn_scores
SELECT predict_date, category, count(*) AS users, min(score) AS min_score, max(score) AS max_score
FROM churn_scores
GROUP BY ALL
