-- The games of the 30 days before the predict date, with their session.
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY start_time) AS session_no
FROM (
    SELECT *, start_time > lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time)
                  + INTERVAL 20 MINUTE AS opens
    FROM played_games WHERE start_time >= '2024-05-02' AND start_time < '2024-06-01'
)
