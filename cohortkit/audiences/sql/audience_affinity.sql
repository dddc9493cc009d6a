-- uses: mail_contacts, ledger
WITH games AS (
    SELECT user_id, g.gametype_id, type_name
    FROM played_games g LEFT JOIN tournaments USING (tournament_id)
    WHERE start_time::DATE BETWEEN '2024-03-02' AND '2024-06-30'
), titles AS (
    SELECT user_id, list(gametype_id ORDER BY n DESC, gametype_id) AS ranked
    FROM (SELECT user_id, gametype_id, count(*) AS n FROM games GROUP BY ALL) GROUP BY ALL
), kinds AS (
    SELECT user_id, first(type_name ORDER BY n DESC, type_name) AS tournament_type
    FROM (SELECT user_id, type_name, count(type_name) AS n FROM games GROUP BY ALL) GROUP BY ALL
), channels AS (
    SELECT user_id, first(channel ORDER BY fees DESC, channel) AS best
    FROM (SELECT user_id, channel, sum(cash_fee) AS fees FROM ledger
          WHERE is_entry AND event_day BETWEEN '2024-03-02' AND '2024-06-30' GROUP BY ALL)
    GROUP BY ALL
)
SELECT user_id, ranked[1] AS primary_gametype_id, ranked[2] AS secondary_gametype_id,
       tournament_type, if(best = 'desktop', 'Y', 'N') AS desktop_aff,
       if(best = 'moweb', 'Y', 'N') AS moweb_aff, if(best = 'app', 'Y', 'N') AS app_aff,
       if(user_id IN (SELECT user_id FROM events_client), 'Y', 'N') AS app_installed
FROM mail_contacts
LEFT JOIN titles USING (user_id) LEFT JOIN kinds USING (user_id) LEFT JOIN channels USING (user_id)
WHERE user_banned = 0 AND last_login >= '2023-07-01'
