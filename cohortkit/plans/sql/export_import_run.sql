-- uses: export_lines
WITH files AS (
    SELECT feed, file_path, max(landed_at) AS landed,
           count(*) FILTER (accepted) AS good, count(*) - good AS bad,
           try_strptime(regexp_extract(file_path, '^exports/(\d{4}-\d\d-\d\d/\d\d)/', 1),
                        '%Y-%m-%d/%H') AS exported
    FROM export_lines
    WHERE feed IN ('user_aux', 'email_preferences', 'platform_tags', 'point_account',
                   'user_ids_to_purge')
    GROUP BY ALL
), hourly_runs(run, began) AS (
    VALUES (1, TIMESTAMP '2024-06-26 03:00'), (2, TIMESTAMP '2024-06-26 05:00'),
           (3, TIMESTAMP '2024-06-28 14:00')
), loaded AS (
    SELECT feed, file_path, good, bad, coalesce(min(run), 4) AS run_no
    FROM files LEFT JOIN hourly_runs
        ON landed <= began AND exported BETWEEN began - INTERVAL 5 HOUR AND began - INTERVAL 1 HOUR
    GROUP BY ALL
), so_far AS (
    -- Each accepted line once for its own run and once for every later one.
    SELECT l.*, try_cast(f[1] AS BIGINT) AS id, run_no AS line_run, unnest(range(run_no, 5)) AS run
    FROM export_lines l JOIN loaded USING (feed, file_path) WHERE accepted
), accounts AS (
    SELECT run, id, line_run, try_cast(f[3] AS TIMESTAMP) AS updated_at
    FROM so_far WHERE feed = 'point_account'
    QUALIFY row_number() OVER (PARTITION BY run, id, line_run ORDER BY file_path DESC, line DESC) = 1
), held AS (
    SELECT DISTINCT feed, run, id,
           CASE feed WHEN 'platform_tags' THEN f[2]
                     WHEN 'email_preferences' THEN try_cast(f[2] AS INT)::VARCHAR END
    FROM so_far s
    WHERE feed <> 'point_account' AND NOT (feed = 'email_preferences' AND EXISTS (
        FROM so_far p WHERE p.feed = 'user_ids_to_purge' AND p.id = s.id AND p.run = s.run))
    UNION ALL
    SELECT 'point_account', run, id, NULL FROM accounts
    QUALIFY line_run = max(line_run) OVER (PARTITION BY run, id)
         OR updated_at IS NULL OR updated_at <= '2024-03-31'
)
SELECT feed, file_path, run_no, good AS accepted, bad AS rejected,
       (SELECT count(*) FROM held h WHERE h.feed = l.feed AND run = run_no) AS stored_rows
FROM loaded l
