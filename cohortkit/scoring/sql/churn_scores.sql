-- Each user's newest usable churn score per predict date, with its band.
SELECT user_id, predict_date, score,
       CASE WHEN score <= 0.3 THEN 'low' WHEN score <= 0.7 THEN 'medium' ELSE 'high' END AS category
FROM model_scores
WHERE kind = 'churn' AND user_id IS NOT NULL AND score BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY user_id, predict_date
                           ORDER BY model_version DESC, updated_at DESC, score_id DESC) = 1
