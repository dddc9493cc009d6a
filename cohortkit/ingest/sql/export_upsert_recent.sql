-- uses: export_lines
WITH sides AS (
    SELECT try_cast(f[1] AS BIGINT) AS account_id,
           if(landed_at < '2024-06-28', 'stored', 'batch') AS origin,
           try_cast(f[2] AS BIGINT) AS points, try_cast(f[3] AS TIMESTAMP) AS updated_at
    FROM export_lines
    WHERE feed = 'point_account' AND accepted
    QUALIFY row_number() OVER (
        PARTITION BY account_id, origin ORDER BY file_path DESC, line DESC) = 1
)
SELECT * FROM sides
WHERE origin = 'batch' OR updated_at IS NULL OR updated_at <= '2024-03-31'
   OR account_id NOT IN (SELECT account_id FROM sides WHERE origin = 'batch')
