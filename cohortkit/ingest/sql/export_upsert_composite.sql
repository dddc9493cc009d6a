-- uses: export_lines
SELECT try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS INT) AS category_id,
       try_cast(f[3] AS INT) AS value, file_path
FROM export_lines
WHERE feed = 'email_preferences' AND accepted AND user_id NOT IN (
    SELECT try_cast(f[1] AS BIGINT) FROM export_lines WHERE feed = 'user_ids_to_purge' AND accepted
)
QUALIFY row_number() OVER (PARTITION BY user_id, category_id ORDER BY file_path DESC, line DESC) = 1
