WITH gaps AS (
    SELECT user_id, day,
           lead(day, 1, DATE '2024-05-02') OVER (PARTITION BY user_id ORDER BY day) - day AS gap
    FROM (SELECT DISTINCT user_id, start_time::DATE AS day FROM played_games)
    WHERE DATE '2024-05-02' - day BETWEEN 1 AND 1095
)
SELECT user_id, count(*) FILTER (gap >= 30) AS num_churns, coalesce(max(gap), -999) AS max_gap,
       coalesce(avg(gap) FILTER (gap >= 30), -999) AS avg_long_gap,
       coalesce(avg(gap) FILTER (gap < 30), -999) AS avg_short_gap,
       coalesce(arg_max(gap, day), -999) AS last_seen_days_ago
FROM (SELECT DISTINCT user_id FROM played_games) LEFT JOIN gaps USING (user_id)
GROUP BY ALL
