-- uses: ledger, daily_margin
SELECT l.event_day, t.gametype_id,
       CASE WHEN c.device IS NULL THEN 'DESKTOP'
            WHEN c.platform = 'skill-sprint' THEN 'SPRINT'
            WHEN c.platform IS DISTINCT FROM 'skill-app' THEN 'MOWEB'
            WHEN operating_system ILIKE '%ios%' THEN 'IOS'
            WHEN operating_system ILIKE '%android%' THEN 'ANDROID'
            ELSE 'UNKNOWN' END AS platform,
       margin, sum(cash_fee) AS cef, -sum(won) AS winnings, sum(cash_fee) * margin AS nar,
       count(DISTINCT l.user_id) FILTER (is_entry) AS total_players,
       count(DISTINCT l.user_id) FILTER (is_entry AND createdate::DATE = l.event_day)
           AS new_players,
       count(DISTINCT l.user_id) FILTER (is_entry AND createdate::DATE < l.event_day)
           AS legacy_players,
       count(*) FILTER (is_entry) AS signups, count(DISTINCT product_id) AS tournaments
FROM ledger l
JOIN tournaments t ON tournament_id = product_id
JOIN daily_margin m ON m.event_day = l.event_day AND m.gametype_id = t.gametype_id
JOIN dim_users u ON u.user_id = l.user_id
LEFT JOIN client_combos c ON c.client_id = l.client_id
WHERE is_entry OR is_prize
GROUP BY 1, 2, 3, 4
