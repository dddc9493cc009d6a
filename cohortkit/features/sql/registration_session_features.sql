-- uses: app_user_sessions, web_sessions
WITH sessions AS (
    SELECT user_id, start_ts::DATE AS day, duration_s AS seconds, true AS app FROM app_user_sessions
    UNION ALL SELECT user_id, start_time::DATE, duration_seconds, false FROM web_sessions
), early AS (
    SELECT u.user_id, createdate, day - createdate::DATE + 1 AS nth, seconds, app,
           2 * pi() * date_sub('second', createdate::DATE, createdate) / 86400 AS angle
    FROM dim_users u
    LEFT JOIN sessions s ON s.user_id = u.user_id AND day - createdate::DATE BETWEEN 0 AND 6
)
SELECT user_id, createdate::DATE AS cohort_day, dayofweek(createdate) + 1 AS day_of_week,
       round(sin(angle), 6) AS sin_registered, round(cos(angle), 6) AS cos_registered,
       count(*) FILTER (app) AS app_sessions, sum(if(app, seconds, 0))::BIGINT AS app_seconds,
       count(DISTINCT nth) FILTER (app) AS app_days,
       coalesce(min(nth) FILTER (app), 0) AS app_first_day, max(if(app, nth, 0)) AS app_last_day,
       count(*) FILTER (NOT app) AS web_sessions,
       sum(if(NOT app, seconds, 0))::BIGINT AS web_seconds,
       count(DISTINCT nth) FILTER (NOT app) AS web_days,
       coalesce(min(nth) FILTER (NOT app), 0) AS web_first_day,
       max(if(NOT app, nth, 0)) AS web_last_day
FROM early
GROUP BY ALL
