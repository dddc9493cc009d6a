-- uses: app_user_sessions, web_sessions, ledger
WITH seconds AS (
    SELECT user_id,
           (SELECT coalesce(sum(duration_s), 0)::BIGINT FROM app_user_sessions s
            WHERE s.user_id = u.user_id) AS app_seconds,
           (SELECT coalesce(sum(duration_seconds), 0)::BIGINT FROM web_sessions s
            WHERE s.user_id = u.user_id) AS web_seconds
    FROM dim_users u
)
SELECT s.*, app_seconds / (app_seconds + web_seconds + 1e-6) AS pct_app,
       web_seconds / (app_seconds + web_seconds + 1e-6) AS pct_web,
       coalesce(sum(cash_fee) FILTER (channel = 'desktop') / nullif(sum(cash_fee), 0), 0)
           AS cef_share_desktop,
       coalesce(sum(cash_fee) FILTER (channel = 'moweb') / nullif(sum(cash_fee), 0), 0)
           AS cef_share_moweb,
       coalesce(sum(cash_fee) FILTER (channel = 'app') / nullif(sum(cash_fee), 0), 0)
           AS cef_share_app
FROM seconds s LEFT JOIN ledger USING (user_id)
GROUP BY ALL
