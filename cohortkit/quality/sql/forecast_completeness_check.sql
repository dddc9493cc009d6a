-- uses: days, budget_lines
WITH needed AS (
    SELECT day, day + ahead::INT AS due,
           NOT EXISTS (FROM budget_lines WHERE app_name = app AND event_day = day + ahead::INT
                       AND forecast_iap IS NOT NULL AND forecast_ad IS NOT NULL) AS lacking
    FROM days, range(8) AS week(ahead), (SELECT DISTINCT app_name AS app FROM events_client)
)
SELECT day AS run_date, count(due) AS expected, count(*) FILTER (lacking) AS missing,
       min(due) FILTER (lacking) AS first_missing_day, missing = 0 AS valid
FROM days LEFT JOIN needed USING (day)
WHERE day BETWEEN '2024-06-01' AND '2024-06-29'
GROUP BY day
