-- uses: days, ad_revenue_daily
WITH shares AS (
    SELECT app_name, date_trunc('month', event_day) AS month, source,
           sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY app_name, month), 0)
               AS missing_share
    FROM ad_revenue_daily GROUP BY app_name, month, source
)
SELECT day AS report_date, source, app_name, missing_share
FROM days JOIN shares s ON month + INTERVAL 1 MONTH = date_trunc('month', day)
WHERE day BETWEEN '2023-11-01' AND '2024-06-29' AND missing_share > 0.01
  AND source IN ('tallgrass', 'quillad', 'moonbeacon', 'pebblecast', 'tinwhistle')
  AND NOT EXISTS (FROM ad_revenue_daily r WHERE r.source = s.source AND event_day = day)
