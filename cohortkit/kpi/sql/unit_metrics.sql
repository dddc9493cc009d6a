-- uses: app_daily_metrics
-- The daily metrics summed per app, studio and company.
SELECT level, name, event_day, sum(COLUMNS(* EXCLUDE (level, name, event_day, app_name))) AS "\0"
FROM (
    SELECT *, unnest(['app', 'studio', 'total']) AS level,
           unnest([app_name, if(app_name IN ('ARENA', 'SPRINT'), 'cash', 'casual'), 'all']) AS name
    FROM app_daily_metrics
)
GROUP BY ALL
