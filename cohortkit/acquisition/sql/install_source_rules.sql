-- uses: device_attribution, placements
SELECT idfv, network, platform,
       CASE WHEN network = 'EMBERLINK' AND lower(campaign_id) IN ('cmp1601', 'cmp3601')
                THEN 'CROSSPROMO'
            WHEN network = 'UNATTRIBUTED'
                AND regexp_matches(lower(concat_ws(' ', device_model, platform)), 'amazon|kindle')
                THEN 'STOREPRELOAD'
            WHEN network = 'ADLUMEN' AND site_id ILIKE 'site-2%' THEN 'ADLUMENAGENCY'
            WHEN network = 'GULLWING' AND campaign_name ILIKE '%video%' THEN 'GULLWINGDIRECT'
            WHEN network = 'CLIPWAVE' AND upper(app_name) = 'ORCHARD' THEN 'ADLUMEN'
            WHEN network = 'CLIPWAVE' AND install_day >= '2024-03-01' THEN 'CLIPWAVEAGENCY'
            ELSE network END AS network_clean,
       CASE WHEN network = 'DUNEMARKSEARCH' AND device_model ILIKE '%ipad%' THEN 'IPHONE'
            WHEN regexp_matches(lower(device_model), 'iphone|ipod') THEN 'IPHONE'
            WHEN device_model ILIKE '%ipad%' THEN 'IPAD'
            WHEN regexp_matches(lower(device_model), 'amazon|kindle') THEN 'AMAZON'
            WHEN lower(platform) = 'ios' AND campaign_id ILIKE 'cmp3%' THEN 'IPAD'
            WHEN platform ILIKE '%android%' THEN 'ANDROID'
            WHEN regexp_matches(lower(platform), 'amazon|kindle') THEN 'AMAZON'
            WHEN platform ILIKE '%ipad%' THEN 'IPAD'
            WHEN regexp_matches(lower(platform), 'ios|iphone|ipod') THEN 'IPHONE'
            ELSE 'UNKNOWN' END AS platform_clean
FROM device_attribution JOIN placements USING (idfv)
