-- uses: first_devices, install_type, device_attribution
-- The users whose first device is a new player's install.
SELECT user_id, network, install_day, real_money_date::DATE AS deposit_day
FROM dim_users
JOIN first_devices USING (user_id)
JOIN install_type t USING (idfv)
JOIN device_attribution USING (idfv)
WHERE t.install_type = 'New'
