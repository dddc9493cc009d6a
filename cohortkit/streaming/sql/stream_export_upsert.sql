-- uses: export_lines
SELECT try_cast(f[1] AS BIGINT) AS account_id, try_cast(f[2] AS BIGINT) AS points,
       try_cast(f[3] AS TIMESTAMP) AS updated_at, file_path
FROM export_lines
WHERE feed = 'point_account' AND accepted
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY file_path DESC, line DESC) = 1
