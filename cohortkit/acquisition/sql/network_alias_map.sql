-- uses: network_names
SELECT network_name, network, min(install_date) AS date_added
FROM ad_partner_installs JOIN network_names ON spelling = network_name
GROUP BY ALL
