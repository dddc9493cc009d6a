WITH marked AS (
    SELECT idfv, event_time, event_day, device_model,
           event_time > lag(event_time) OVER (PARTITION BY idfv ORDER BY event_time)
               + INTERVAL 15 MINUTE AS opens
    FROM events_client WHERE idfv IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY idfv ORDER BY event_time) AS n FROM marked
), cut AS (
    SELECT idfv, min(event_day) AS event_day, min(event_time) AS start_ts,
           max(event_time) AS end_ts, left(max(device_model), 80) AS model
    FROM numbered GROUP BY idfv, n
)
SELECT idfv, event_day,
       row_number() OVER (PARTITION BY idfv, event_day ORDER BY start_ts) AS session_no,
       start_ts, end_ts, date_sub('second', start_ts, end_ts) AS duration_s,
       CASE WHEN model IS NULL OR regexp_matches(model, '(?i)^(iphone|ipad|ipod|imac|macbook)')
                THEN 'ios'
            WHEN regexp_matches(model, '(?i)^(kf|kindle)') THEN 'amazon'
            ELSE 'android' END AS platform,
       CASE WHEN regexp_matches(model, '(?i)^(imac|macbook)') THEN 'apple laptop'
            ELSE nullif(regexp_extract(lower(model), '^(iphone|ipad|ipod)'), '') END AS device_type,
       model AS device_model
FROM cut
WHERE end_ts >= start_ts + INTERVAL 1 SECOND
