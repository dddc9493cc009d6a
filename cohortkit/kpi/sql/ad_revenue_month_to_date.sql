-- uses: days, ad_revenue_daily, budget_lines
WITH means AS (
    SELECT app_name, day AS report_date,
           sum(if(event_day BETWEEN '2024-06-01' AND day, revenue, 0)) / day(day) AS mtd_revenue,
           sum(if(event_day < '2024-06-01', revenue, 0)) / 31 AS previous_revenue,
           (SELECT coalesce(sum(forecast_ad), 0) FROM budget_lines b
            WHERE b.app_name = r.app_name AND b.event_day BETWEEN '2024-06-01' AND day) / day(day)
               AS mtd_budget
    FROM days, ad_revenue_daily r
    WHERE day BETWEEN '2024-06-01' AND '2024-06-29'
      AND event_day BETWEEN '2024-05-01' AND '2024-06-29'
    GROUP BY app_name, day
)
SELECT app_name, report_date, mtd_revenue, previous_revenue,
       coalesce(mtd_revenue / nullif(previous_revenue, 0) - 1, 0) AS delta, mtd_budget,
       coalesce(mtd_revenue / nullif(mtd_budget, 0) - 1, 0) AS pct_to_budget
FROM means
