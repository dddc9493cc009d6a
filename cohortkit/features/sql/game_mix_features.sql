WITH games AS (
    SELECT user_id, g.gametype_id, category,
           count(*) OVER (PARTITION BY user_id, g.gametype_id) AS of_title
    FROM played_games g LEFT JOIN tournaments USING (tournament_id)
)
SELECT user_id, count(*) AS games, count(DISTINCT gametype_id) AS titles,
       avg(if(category = 'Arcade', 1, 0)) AS share_arcade,
       avg(if(category = 'Card', 1, 0)) AS share_card,
       avg(if(category = 'Game Show', 1, 0)) AS share_game_show,
       avg(if(category = 'Sports', 1, 0)) AS share_sports,
       avg(if(category = 'Strategy', 1, 0)) AS share_strategy,
       avg(if(category = 'Word', 1, 0)) AS share_word,
       avg(if(category IN ('Arcade', 'Card', 'Game Show', 'Sports', 'Strategy', 'Word'), 0, 1))
           AS share_other,
       first(gametype_id ORDER BY of_title DESC, gametype_id) AS favorite_gametype_id,
       max(of_title) / count(*) AS favorite_share
FROM games
GROUP BY ALL
