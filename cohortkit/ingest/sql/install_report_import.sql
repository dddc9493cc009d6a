-- uses: report_records
SELECT app_name, platform, r['install_device_id'] AS ad_partner_id,
       r['attribution_network_name'] AS network_name,
       try_strptime(r['install_date_adjusted'], '%Y-%m-%d %H:%M:%S') AS install_date,
       left(coalesce(r['attribution_site'], r['attribution_site.site_id']), 512) AS site_id,
       r['install_devices_ids.android_id'] AS android_id,
       upper(nullif(if(length(r['install_devices_ids.idfa']) = 36, r['install_devices_ids.idfa'],
                       NULL), '00000000-0000-0000-0000-000000000000')) AS idfa,
       upper(nullif(if(length(r['install_devices_ids.idfv']) = 36, r['install_devices_ids.idfv'],
                       NULL), '00000000-0000-0000-0000-000000000000')) AS idfv,
       left(coalesce(r['install_original_request.campaignid'],
                     r['install_original_request.iad-campaign-id'],
                     r['install_original_request.campaign_id']), 80) AS request_campaign_id,
       if(network_name ILIKE 'clipwave%',
          coalesce(r['install_original_request.adgroup_name'],
                   r['install_original_request.meta_data.adgroup_name']),
          coalesce(r['install_original_request.adgroup_id'],
                   r['install_original_request.adgroup'])) AS request_adgroup,
       left(r['install_original_request.keyword'], 80) AS request_keyword
FROM report_records
WHERE feed = 'install'
