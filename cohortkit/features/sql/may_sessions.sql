-- uses: may_games
SELECT user_id, date_sub('second', min(start_time), max(start_time)) AS seconds
FROM may_games
GROUP BY user_id, session_no
