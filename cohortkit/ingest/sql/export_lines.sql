-- Every line of the hourly exports, split into fields, and whether its feed accepts it.
WITH split AS (
    SELECT *, string_split(line, '~') AS f,
           f[3] = '' OR (regexp_full_match(f[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                         AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS third_is_time
    FROM landed_lines
)
SELECT feed, file_path, landed_at, line, f,
       regexp_full_match(f[1], '\d{1,18}') AND CASE feed
           WHEN 'user_aux'
               THEN len(f) = 4 AND third_is_time AND regexp_full_match(f[4], '(\d{1,10}\.\d\d)?')
           WHEN 'email_preferences'
               THEN len(f) = 3 AND regexp_full_match(f[2], '\d{1,9}')
                    AND regexp_full_match(f[3], '\d{0,9}')
           WHEN 'platform_tags' THEN len(f) = 2
           WHEN 'point_account'
               THEN len(f) = 3 AND regexp_full_match(f[2], '\d{1,18}') AND third_is_time
           WHEN 'user_ids_to_purge' THEN len(f) = 1
       END AS accepted
FROM split
