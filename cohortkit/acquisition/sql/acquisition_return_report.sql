-- uses: install_rollup, spend_rollup, payer_retention_rollup, predicted_ltv_rollup
WITH own AS (
    SELECT report_key, sum(installs) FILTER (source = 'device')::BIGINT AS devices,
           sum(day7_bookings) FILTER (source = 'device') AS day7,
           sum(day30_bookings) FILTER (source = 'device') AS day30
    FROM install_rollup GROUP BY ALL
), joined AS (
    SELECT report_key, coalesce(devices, 0) AS installs,
           coalesce(day7, 0) AS day7_bookings, coalesce(day30, 0) AS day30_bookings,
           coalesce(payers, 0) AS payers, coalesce(day7_payers_retained, 0) AS day7_payers_retained,
           coalesce(predicted_revenue, 0) AS predicted_revenue,
           coalesce(predicted_ad_revenue, 0) AS predicted_ad_revenue, cost
    FROM own FULL JOIN spend_rollup USING (report_key)
    FULL JOIN payer_retention_rollup USING (report_key)
    FULL JOIN predicted_ltv_rollup USING (report_key)
)
SELECT *, cost / nullif(installs, 0) AS cpi, day7_bookings / nullif(cost, 0) AS day7_roas,
       day30_bookings / nullif(cost, 0) AS day30_roas,
       (predicted_revenue + predicted_ad_revenue) / nullif(cost, 0) AS predicted_roas
FROM joined
