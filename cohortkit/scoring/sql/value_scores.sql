-- Each device's newest usable value score per horizon.
SELECT * FROM model_scores
WHERE kind = 'ltv' AND model_version = 2 AND idfv IS NOT NULL AND isfinite(score)
QUALIFY row_number() OVER (PARTITION BY idfv, days_observation, days_horizon
                           ORDER BY updated_at DESC, score_id DESC) = 1
