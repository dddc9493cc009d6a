-- uses: paid_installs, first_events
SELECT coalesce(device, e.idfv) AS idfv, if(device IS NULL, e.app_name, p.app_name) AS app_name,
       if(device IS NULL, e.platform, p.platform) AS platform,
       coalesce(event_time, install_date) AS install_time, install_time::DATE AS install_day,
       coalesce(network, 'UNATTRIBUTED') AS network, campaign_id, request_adgroup
FROM first_events e FULL JOIN paid_installs p ON device = e.idfv
