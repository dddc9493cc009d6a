-- uses: resolve_installs
SELECT DISTINCT synthetic_id, app_name, network_name, campaign_id, install_date
FROM resolve_installs
WHERE attributed AND synthetic_id IS NOT NULL
QUALIFY install_date = min(install_date) OVER (PARTITION BY synthetic_id)
