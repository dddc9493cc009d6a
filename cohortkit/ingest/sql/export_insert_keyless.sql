-- uses: export_lines
SELECT try_cast(f[1] AS BIGINT) AS user_id, nullif(f[2], '') AS tag,
       if(landed_at < '2024-06-28', 1, 2) AS load_run, file_path
FROM export_lines
WHERE feed = 'platform_tags' AND accepted
QUALIFY row_number() OVER (PARTITION BY user_id, tag ORDER BY load_run, file_path DESC) = 1
