-- uses: distinct_events, named_installs
WITH changed AS (
    SELECT idfv FROM events_client GROUP BY idfv
    HAVING min(event_day) >= '2024-06-29' OR max(event_day) >= '2024-06-26'
        OR max(event_day) FILTER (event_name IN ('iapPurchase', 'cashDeposit')) >= '2024-06-22'
    UNION SELECT device FROM named_installs WHERE inserted_on >= '2024-06-28'
)
SELECT e.idfv, min(event_day) AS install_day, max(event_day) AS last_active_day,
       coalesce(sum(num_attr1) FILTER (event_name IN ('iapPurchase', 'cashDeposit')), 0)
           AS bookings,
       c.idfv IS NOT NULL AS refreshed
FROM distinct_events e LEFT JOIN changed c ON c.idfv = e.idfv
WHERE e.idfv IS NOT NULL AND (c.idfv IS NOT NULL OR received_at < '2024-06-29')
GROUP BY ALL
