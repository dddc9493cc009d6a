-- uses: report_keys
WITH scores AS (
    SELECT idfv, kind, score FROM model_scores
    WHERE days_observation = 7 AND days_horizon = 90 AND model_version = 2 AND isfinite(score)
      AND kind IN ('ltv', 'ad_ltv')
    QUALIFY row_number() OVER (PARTITION BY idfv, kind ORDER BY updated_at DESC, score_id DESC) = 1
)
SELECT report_key, count(DISTINCT k.idfv) AS installs, count(DISTINCT s.idfv) AS scored_devices,
       sum(if(kind = 'ltv', score, 0)) AS predicted_revenue,
       sum(if(kind = 'ad_ltv', score, 0)) AS predicted_ad_revenue
FROM report_keys k LEFT JOIN scores s ON s.idfv = k.idfv
WHERE source = 'device'
GROUP BY ALL
