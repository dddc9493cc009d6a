WITH marked AS (
    SELECT user_id, start_time AS began,
           began > lag(began) OVER (PARTITION BY user_id ORDER BY began)
               + INTERVAL 20 MINUTE AS opens
    FROM played_games
), numbered AS (
    SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY began) AS session_no
    FROM marked
)
SELECT user_id, session_no, min(began) AS start_time, max(began) AS end_time,
       date_sub('second', min(began), max(began)) AS duration_seconds, count(*) AS games
FROM numbered
GROUP BY ALL
