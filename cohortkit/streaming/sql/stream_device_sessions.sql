-- uses: timely_events
WITH marked AS (
    SELECT idfv, event_time, event_id,
           event_time > lag(event_time) OVER (PARTITION BY idfv ORDER BY event_time)
               + INTERVAL 15 MINUTE AS opens
    FROM timely_events WHERE idfv IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY idfv ORDER BY event_time) AS n FROM marked
)
SELECT idfv, min(event_time) AS start_ts, max(event_time) AS end_ts,
       date_sub('second', start_ts, end_ts) AS duration_s, count(DISTINCT event_id) AS events
FROM numbered
GROUP BY idfv, n
HAVING duration_s > 0
