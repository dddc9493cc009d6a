-- uses: named_installs, network_names
SELECT * FROM named_installs JOIN network_names ON spelling = network_name
WHERE install_date IS NOT NULL AND lower(network_name) <> 'unattributed' AND device IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device ORDER BY click_date DESC NULLS LAST, network_name, load_id) = 1
