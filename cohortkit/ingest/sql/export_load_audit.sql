-- uses: export_lines
WITH files AS (
    SELECT feed, file_path, count(*) AS lines, count(*) FILTER (accepted) AS good,
           try_strptime(regexp_extract(file_path, '^exports/(\d{4}-\d\d-\d\d/\d\d)/', 1),
                        '%Y-%m-%d/%H') AS exported
    FROM export_lines
    WHERE feed IN ('user_aux', 'email_preferences', 'platform_tags', 'point_account')
    GROUP BY ALL
)
SELECT feed, file_path, exported::DATE AS file_date, hour(exported) AS file_hour,
       good AS accepted, lines - good AS rejected,
       200 * rejected / (lines + good) AS pct_diff, pct_diff < 90 AS passed
FROM files
