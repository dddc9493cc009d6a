-- uses: registrants, ltv_by_age
WITH matured AS (
    SELECT * FROM registrants,
         unnest([0, 1, 3, 7, 14, 30, 60, 90, 180, 360, 720, 1080]) AS horizons(horizon)
    WHERE install_day + horizon <= '2024-06-29'
)
SELECT m.network, horizon, count(DISTINCT m.user_id) AS registrants,
       count(DISTINCT v.user_id) AS umps, coalesce(sum(cef), 0) AS cef, coalesce(sum(nar), 0) AS nar
FROM matured m
LEFT JOIN ltv_by_age v ON v.user_id = m.user_id AND event_day - install_day BETWEEN 0 AND horizon
GROUP BY ALL
