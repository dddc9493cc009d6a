-- uses: days
WITH expected AS (
    SELECT app_name, day, hour
    FROM (SELECT DISTINCT app_name FROM events_client), days, range(24) AS clock(hour)
    WHERE NOT (day = '2024-03-10' AND hour = 2)
), seen AS (
    SELECT app_name, event_time::DATE AS day, hour(event_time) AS hour,
           count(synthetic_id) > 0 AS covered
    FROM events_client GROUP BY ALL
)
SELECT app_name, day AS event_day, count(*) AS expected_hours, count(covered) AS hours_with_rows,
       count(*) FILTER (covered) AS hours_covered,
       min(hour) FILTER (covered IS NOT TRUE) AS first_missing_hour,
       bool_and(covered IS TRUE) AS valid
FROM expected LEFT JOIN seen USING (app_name, day, hour)
GROUP BY ALL
