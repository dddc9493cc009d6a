-- uses: device_attribution, paid_installs
SELECT a.idfv, campaign_name, site_id, p.request_adgroup, country_code,
       (SELECT max(e.device_model) FROM events_client e WHERE e.idfv = a.idfv) AS device_model
FROM device_attribution a LEFT JOIN paid_installs p ON device = a.idfv
