-- uses: days
WITH named AS (
    SELECT DISTINCT model_path,
           regexp_extract(
               split_part(model_path, '/', -1),
               '^([a-z_]+)_model_v(\d{1,9})_(\d{1,9})_(\d{1,9})_(\d{4}-\d\d-\d\d)\.pkl$',
               ['kind', 'version', 'observation', 'horizon', 'dated']) AS part
    FROM model_scores
), registry AS (
    SELECT part.kind, try_cast(part.observation AS INT) AS days_observation,
           try_cast(part.horizon AS INT) AS days_horizon, model_path,
           try_cast(part.version AS INT) AS model_version,
           try_cast(part.dated AS DATE) AS model_date
    FROM named WHERE model_date IS NOT NULL
), grid AS (
    SELECT DISTINCT kind, days_observation, days_horizon, day AS predict_date FROM registry, days
)
SELECT g.*, model_path, model_version, model_date
FROM grid g
LEFT JOIN registry r ON r.kind = g.kind AND r.days_observation = g.days_observation
    AND r.days_horizon = g.days_horizon AND model_date <= predict_date
QUALIFY row_number() OVER (PARTITION BY g.kind, g.days_observation, g.days_horizon, predict_date
                           ORDER BY model_date DESC, model_version DESC, model_path DESC) = 1
