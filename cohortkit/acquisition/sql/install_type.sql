-- uses: first_logins, first_devices
WITH first_users AS (
    SELECT idfv, user_id, event_time FROM events_client
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idfv ORDER BY event_time, user_id) = 1
), legacy AS (
    SELECT user_id FROM dim_users
    EXCEPT
    SELECT user_id
    FROM dim_users JOIN first_logins USING (user_id) JOIN events_client USING (user_id)
    WHERE activity_date::DATE = createdate::DATE AND platform_id > 2
      AND abs(epoch_us(event_time + INTERVAL 3 HOUR) - epoch_us(activity_date)) <= 3600000000
)
SELECT d.idfv, u.user_id AS first_user_id, event_time AS first_login,
       if(l.user_id IS NULL, 'New', 'Legacy') AS install_type, f.idfv IS NOT NULL AS is_first_device
FROM (SELECT DISTINCT idfv FROM events_client WHERE idfv IS NOT NULL) d
LEFT JOIN first_users u ON u.idfv = d.idfv
LEFT JOIN legacy l ON l.user_id = u.user_id
LEFT JOIN first_devices f ON f.user_id = u.user_id AND f.idfv = d.idfv
