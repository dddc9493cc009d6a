-- uses: device_attribution, resolve_installs, spend_report_import, network_names
-- Devices, the partner's unattributed installs and lines of spend, each with its report key.
WITH stacked AS (
    SELECT 'device' AS source, idfv, app_name, network, platform, install_day AS day
    FROM device_attribution
    UNION ALL BY NAME
    SELECT 'partner' AS source, r.app_name, 'UNATTRIBUTED' AS network, platform,
           r.install_date::DATE AS day
    FROM resolve_installs r JOIN ad_partner_installs USING (load_id) WHERE NOT attributed
    UNION ALL BY NAME
    SELECT 'spend' AS source, app AS app_name, coalesce(network, 'UNKNOWN') AS network, platform,
           start_date AS day, COLUMNS('^adn_')
    FROM spend_report_import s LEFT JOIN network_names ON spelling = s.source
)
SELECT *, coalesce(regexp_replace(upper(app_name), '[^A-Z0-9]', '', 'g'), 'UNKNOWN') AS app_clean,
       CASE WHEN platform ILIKE '%android%' THEN 'ANDROID'
            WHEN regexp_matches(platform, '(?i)amazon|kindle') THEN 'AMAZON'
            WHEN platform ILIKE '%ipad%' THEN 'IPAD'
            WHEN regexp_matches(platform, '(?i)ios|iphone|ipod') THEN 'IPHONE'
            ELSE 'UNKNOWN' END AS platform_clean,
       concat_ws('||', app_clean, network, platform_clean, epoch(day)::BIGINT) AS report_key
FROM stacked
