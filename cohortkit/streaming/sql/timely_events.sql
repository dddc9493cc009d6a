-- The events within the streams' lateness limit.
SELECT * FROM events_client
WHERE received_at BETWEEN event_time - INTERVAL 1 DAY AND event_time + INTERVAL 7 DAY
