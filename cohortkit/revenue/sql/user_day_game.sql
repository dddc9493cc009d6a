-- uses: ledger
WITH titled AS (
    SELECT l.*, regexp_extract(description, 'Ladder Joining Fee: (.*)', 1) AS rest,
           coalesce(game_name, regexp_extract_all(rest, '^(.*) Ladder', 1)[1]) AS game
    FROM ledger l LEFT JOIN tournaments ON tournament_id = product_id
    WHERE is_entry OR is_prize
)
SELECT user_id, event_day, game, sum(cash_fee) AS cef, sum(play_fee) AS pef,
       count(*) FILTER (cash_fee <> 0) AS cgp, count(*) FILTER (play_fee <> 0) AS fgp,
       sum(won) AS winnings, sum(cash_fee - won) AS nar,
       sum(if(channel = 'desktop', cash_fee, 0)) AS cef_desktop,
       sum(if(channel = 'moweb', cash_fee, 0)) AS cef_moweb,
       sum(if(channel = 'app', cash_fee, 0)) AS cef_app
FROM titled
WHERE game IS NOT NULL
GROUP BY ALL
