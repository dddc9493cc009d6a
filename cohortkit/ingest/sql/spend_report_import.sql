WITH newest AS (
    SELECT start_date, updated_at,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (start_date, updated_at)),
                                 '(?s)N/A(\s+\(.*)?', '', 'g'), '') AS "\0"
    FROM campaign_stats
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY start_date)
)
SELECT start_date, app, source, platform, country_field, adn_campaign_id, adn_sub_campaign_id,
       trunc(try_cast(coalesce(COLUMNS('^adn_(impressions|clicks|installs)$'), '0')
                      AS DECIMAL(38, 20)))::BIGINT AS "\0",
       round(try_cast(coalesce(adn_cost, '0') AS DECIMAL(38, 20)), 2) AS adn_cost, updated_at
FROM newest
WHERE regexp_full_match(coalesce(COLUMNS('^adn_(impressions|clicks|installs|cost)$'), '0'),
                        '-?\d{1,12}(\.\d+)?')
