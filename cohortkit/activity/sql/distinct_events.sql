-- The events without their replayed copies.
SELECT DISTINCT * FROM events_client
