-- uses: days
WITH apps AS (
    SELECT day, count(*) FILTER (install_date::DATE = day) AS today,
           count(*) FILTER (install_date::DATE = day - 1) AS yesterday,
           count(*) FILTER (install_date::DATE < day) / 7 AS usual
    FROM days LEFT JOIN ad_partner_installs
        ON lower(network_name) <> 'unattributed' AND install_date::DATE BETWEEN day - 7 AND day
    WHERE day BETWEEN '2023-10-08' AND '2024-06-29'
    GROUP BY day, app_name
)
SELECT day AS event_day, sum(today)::BIGINT AS installs,
       count(*) FILTER (today > 0) AS apps_present,
       count(*) FILTER (today < usual / 2) AS apps_below_week,
       count(*) FILTER (yesterday > 500 AND today < 0.4 * yesterday) AS apps_collapsed,
       installs > 100 AND apps_present >= 4 AND apps_below_week = 0 AND apps_collapsed <= 1 AS valid
FROM apps
GROUP BY day
