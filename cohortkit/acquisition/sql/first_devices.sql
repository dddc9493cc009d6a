-- The device on which each user was first seen.
SELECT user_id, idfv FROM events_client
WHERE user_id IS NOT NULL AND idfv IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, idfv) = 1
