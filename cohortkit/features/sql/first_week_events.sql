-- uses: first_events
-- Each device's events of the seven days from its first, with the install's app and time.
SELECT e.*, f.app_name AS installed_app, f.event_time AS install_time
FROM events_client e JOIN first_events f USING (idfv)
WHERE e.event_time <= f.event_time + INTERVAL 7 DAY
