-- uses: ledger
WITH daily AS (
    SELECT user_id, event_day, sum(deposited) AS day_total FROM ledger WHERE is_deposit GROUP BY ALL
), compared AS (
    SELECT d.*, sum(b.day_total) AS ever,
           avg(b.day_total) FILTER (d.event_day - b.event_day IN (1, 2)) AS baseline
    FROM daily d JOIN daily b ON b.user_id = d.user_id AND b.event_day <= d.event_day
    GROUP BY ALL
)
SELECT user_id, event_day, day_total, baseline, day_total - baseline AS increase
FROM compared JOIN dim_users USING (user_id)
WHERE day_total > baseline + 500 AND day_total > 2 * baseline
  AND event_day - createdate::DATE >= 30 AND real_money_date IS NOT NULL
  AND (event_day - real_money_date::DATE < 180 OR ever <= 15000)
