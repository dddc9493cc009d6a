SELECT user_id, event_day, min(event_time) AS start_ts, max(event_time) AS end_ts
FROM events_client
WHERE user_id IS NOT NULL
GROUP BY ALL
