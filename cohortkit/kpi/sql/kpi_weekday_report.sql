-- uses: unit_weeks
WITH compared AS (
    SELECT report_date, level, name, metric, sum(value) FILTER (back = 0)::DOUBLE AS current_value,
           avg(value) FILTER (back IN (7, 14, 21, 28)) AS baseline
    FROM (
        SELECT *, unnest(['bookings', 'daily_active_users', 'installs', 'payers']) AS metric,
               unnest([bookings, daily_active_users::BIGINT, installs::BIGINT, payers::BIGINT])
                   AS value
        FROM unit_weeks
    )
    GROUP BY ALL
    UNION ALL
    SELECT report_date, level, name, 'rolling_arpdau',
           coalesce(sum(bookings) FILTER (back < 7)
                    / nullif(sum(daily_active_users) FILTER (back < 7), 0), 0),
           coalesce(sum(bookings) FILTER (back >= 7)
                    / nullif(sum(daily_active_users) FILTER (back >= 7), 0), 0)
    FROM unit_weeks WHERE back < 14
    GROUP BY ALL
)
SELECT *, coalesce((current_value - baseline) / nullif(baseline, 0), 0) AS delta FROM compared
