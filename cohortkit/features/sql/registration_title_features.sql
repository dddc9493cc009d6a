WITH game_types AS (
    SELECT gametype_id, max(game_name) AS title, max(category) AS category
    FROM tournaments GROUP BY ALL
)
SELECT u.user_id, count(game_id) AS games,
       count(*) FILTER (category = 'Arcade') AS arcade_games,
       count(*) FILTER (category = 'Card') AS card_games,
       count(*) FILTER (category = 'Game Show') AS game_show_games,
       count(*) FILTER (category = 'Strategy') AS strategy_games,
       count(*) FILTER (category = 'Word') AS word_games,
       count(*) FILTER (title = 'Harbor Patience') AS harbor_patience_games,
       count(*) FILTER (title = 'Gem Cartwheel') AS gem_cartwheel_games,
       count(*) FILTER (title = 'Letter Loft') AS letter_loft_games,
       count(*) FILTER (title = 'Triple Summit') AS triple_summit_games,
       count(*) FILTER (title = 'Bubble Belfry') AS bubble_belfry_games,
       count(*) FILTER (title = 'Quiz Carousel') AS quiz_carousel_games,
       count(*) FILTER (title = 'Tile & Tide') AS tile_and_tide_games,
       count(*) FILTER (title = 'Café Crosswords') AS cafe_crosswords_games,
       count(*) FILTER (title = 'Pocket Putter') AS pocket_putter_games,
       count(*) FILTER (title = 'Moat Keeper') AS moat_keeper_games,
       games - harbor_patience_games - gem_cartwheel_games - letter_loft_games
           - triple_summit_games - bubble_belfry_games - quiz_carousel_games - tile_and_tide_games
           - cafe_crosswords_games - pocket_putter_games - moat_keeper_games AS other_games
FROM dim_users u
LEFT JOIN played_games g
    ON g.user_id = u.user_id AND start_time::DATE - createdate::DATE BETWEEN 0 AND 6
LEFT JOIN game_types USING (gametype_id)
GROUP BY u.user_id
