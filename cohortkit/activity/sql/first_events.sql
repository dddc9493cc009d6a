-- The first event of each device.
SELECT * FROM events_client
WHERE idfv IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idfv ORDER BY event_time, event_id) = 1
