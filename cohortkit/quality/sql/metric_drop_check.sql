-- uses: app_daily_metrics
WITH figures AS (
    UNPIVOT app_daily_metrics
    ON bookings, daily_active_users, installs, payers, day7_retained, day30_retained
    INTO NAME metric VALUE figure
)
SELECT app_name, today.event_day, metric, yesterday.figure AS yesterday_value,
       metric NOT LIKE '%retained' AND app_name <> 'SPRINT' AS blocking
FROM figures today JOIN figures yesterday USING (app_name, metric)
WHERE yesterday.event_day + 1 = today.event_day AND today.figure = 0 AND yesterday.figure > 0
