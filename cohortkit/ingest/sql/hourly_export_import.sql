-- uses: export_lines
SELECT try_cast(f[1] AS BIGINT) AS user_id, nullif(f[2], '') AS display_name,
       try_cast(f[3] AS TIMESTAMP) AS last_login,
       try_cast(f[4] AS DECIMAL(18, 2)) AS total_deposits, file_path
FROM export_lines
WHERE feed = 'user_aux' AND accepted
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_path DESC, line DESC) = 1
