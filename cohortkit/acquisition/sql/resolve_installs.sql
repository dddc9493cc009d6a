-- uses: phones_by_id
WITH standing AS (
    SELECT *, lower(network_name) <> 'unattributed' AS attributed,
           coalesce(matched_on LIKE '%claim', false) AS claimed
    FROM ad_partner_installs
    WHERE ad_partner_id IS NOT NULL AND network_name IS NOT NULL AND install_date IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY app_name, ad_partner_id ORDER BY attributed DESC, inserted_on DESC) = 1
), matched AS (
    SELECT s.*, coalesce(a.phone, b.phone) AS synthetic_id,
           CASE WHEN a.phone IS NOT NULL THEN 1 WHEN b.phone IS NOT NULL THEN 2 END AS match_pass
    FROM standing s
    LEFT JOIN phones_by_id a ON a.id_type = 'idfa'
        AND a.id = CASE platform WHEN 'ios' THEN idfa WHEN 'android' THEN adid END
    LEFT JOIN phones_by_id b ON b.id_type = if(platform = 'ios', 'idfv', 'android_id')
        AND b.id = CASE WHEN platform = 'ios' THEN idfv
                        WHEN platform IN ('android', 'amazon') THEN android_id END
)
SELECT load_id, app_name, ad_partner_id, network_name, campaign_id, install_date, attributed,
       synthetic_id, match_pass,
       if(attributed, row_number() OVER (PARTITION BY attributed, app_name, ad_partner_id
                                         ORDER BY claimed, install_date, load_id), NULL)
           AS device_rank,
       if(attributed AND synthetic_id IS NOT NULL,
          row_number() OVER (PARTITION BY attributed, app_name, synthetic_id
                             ORDER BY claimed, install_date, load_id), NULL) AS id_rank
FROM matched
