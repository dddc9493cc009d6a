-- uses: days, app_daily_metrics, budget_lines
WITH means AS (
    SELECT app_name, day AS report_date,
           avg(bookings) FILTER (event_day >= '2024-06-01') AS mtd_bookings,
           avg(bookings) FILTER (event_day < '2024-06-01') AS previous_bookings,
           (SELECT coalesce(sum(forecast_iap), 0) FROM budget_lines b
            WHERE b.app_name = m.app_name AND b.event_day BETWEEN '2024-06-01' AND day) / day(day)
               AS mtd_budget
    FROM days JOIN app_daily_metrics m ON event_day BETWEEN '2024-05-01' AND day
    WHERE day BETWEEN '2024-06-01' AND '2024-06-29'
    GROUP BY app_name, day
)
SELECT app_name, report_date, mtd_bookings, previous_bookings,
       coalesce(mtd_bookings / nullif(previous_bookings, 0) - 1, 0) AS delta, mtd_budget,
       coalesce(mtd_bookings / nullif(mtd_budget, 0) - 1, 0) AS pct_to_budget
FROM means
