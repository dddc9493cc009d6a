-- uses: resolve_installs, distinct_events
WITH winners AS (
    SELECT r.*, country_code FROM resolve_installs r JOIN ad_partner_installs USING (load_id)
    WHERE id_rank = 1
), facts AS (
    SELECT *, event_name = 'iapPurchase' AS bought, if(bought, num_attr1, NULL) AS amount,
           coalesce(min(event_time) OVER (PARTITION BY app_name, synthetic_id), install_date)
               AS install_time,
           event_day - install_time::DATE AS age
    FROM distinct_events FULL JOIN winners USING (app_name, synthetic_id)
    WHERE app_name NOT IN ('ARENA', 'SPRINT') AND synthetic_id IS NOT NULL
)
SELECT app_name, synthetic_id, install_time, install_time::DATE AS install_day,
       coalesce(max(network_name), 'unattributed') AS network_name, campaign_id,
       coalesce(max(country_code), max(country) FILTER (country <> 'NULL')) AS country,
       min(event_time) FILTER (bought) AS first_purchase,
       max(event_time) FILTER (bought) AS last_purchase,
       max(event_day) AS last_active_day, coalesce(sum(amount), 0) AS todate_bookings,
       coalesce(sum(amount) FILTER (age <= 1), 0) AS day1_bookings,
       coalesce(sum(amount) FILTER (age <= 2), 0) AS day2_bookings,
       coalesce(sum(amount) FILTER (age <= 3), 0) AS day3_bookings,
       coalesce(sum(amount) FILTER (age <= 7), 0) AS day7_bookings,
       coalesce(sum(amount) FILTER (age <= 14), 0) AS day14_bookings,
       coalesce(sum(amount) FILTER (age <= 30), 0) AS day30_bookings,
       coalesce(sum(amount) FILTER (age <= 60), 0) AS day60_bookings,
       coalesce(sum(amount) FILTER (age <= 90), 0) AS day90_bookings,
       coalesce(sum(amount) FILTER (age <= 180), 0) AS day180_bookings,
       coalesce(sum(amount) FILTER (age <= 360), 0) AS day360_bookings,
       coalesce(sum(amount) FILTER (age <= 540), 0) AS day540_bookings,
       max(if(bought AND age <= 1, 1, 0)) AS day1_payer,
       max(if(bought AND age <= 2, 1, 0)) AS day2_payer,
       max(if(bought AND age <= 3, 1, 0)) AS day3_payer,
       max(if(bought AND age <= 7, 1, 0)) AS day7_payer,
       max(if(bought AND age <= 14, 1, 0)) AS day14_payer,
       max(if(bought AND age <= 30, 1, 0)) AS day30_payer,
       max(if(bought AND age <= 60, 1, 0)) AS day60_payer,
       max(if(bought AND age <= 90, 1, 0)) AS day90_payer,
       max(if(bought AND age <= 180, 1, 0)) AS day180_payer,
       max(if(bought AND age <= 360, 1, 0)) AS day360_payer,
       max(if(bought AND age <= 540, 1, 0)) AS day540_payer,
       max(if(age = 1, 1, 0)) AS day1_retained,
       max(if(age = 2, 1, 0)) AS day2_retained,
       max(if(age = 3, 1, 0)) AS day3_retained,
       max(if(age = 7, 1, 0)) AS day7_retained,
       max(if(age = 14, 1, 0)) AS day14_retained,
       max(if(age = 30, 1, 0)) AS day30_retained,
       max(if(age = 60, 1, 0)) AS day60_retained,
       max(if(age = 90, 1, 0)) AS day90_retained,
       max(if(age = 180, 1, 0)) AS day180_retained,
       max(if(age = 360, 1, 0)) AS day360_retained,
       max(if(age = 540, 1, 0)) AS day540_retained
FROM facts
GROUP BY ALL
