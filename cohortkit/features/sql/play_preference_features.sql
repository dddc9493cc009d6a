SELECT user_id, count(*) AS games,
       avg(if(hour(start_time) = 0, 1, 0)) AS hour_0,
       avg(if(hour(start_time) = 1, 1, 0)) AS hour_1,
       avg(if(hour(start_time) = 2, 1, 0)) AS hour_2,
       avg(if(hour(start_time) = 3, 1, 0)) AS hour_3,
       avg(if(hour(start_time) = 4, 1, 0)) AS hour_4,
       avg(if(hour(start_time) = 5, 1, 0)) AS hour_5,
       avg(if(hour(start_time) = 6, 1, 0)) AS hour_6,
       avg(if(hour(start_time) = 7, 1, 0)) AS hour_7,
       avg(if(hour(start_time) = 8, 1, 0)) AS hour_8,
       avg(if(hour(start_time) = 9, 1, 0)) AS hour_9,
       avg(if(hour(start_time) = 10, 1, 0)) AS hour_10,
       avg(if(hour(start_time) = 11, 1, 0)) AS hour_11,
       avg(if(hour(start_time) = 12, 1, 0)) AS hour_12,
       avg(if(hour(start_time) = 13, 1, 0)) AS hour_13,
       avg(if(hour(start_time) = 14, 1, 0)) AS hour_14,
       avg(if(hour(start_time) = 15, 1, 0)) AS hour_15,
       avg(if(hour(start_time) = 16, 1, 0)) AS hour_16,
       avg(if(hour(start_time) = 17, 1, 0)) AS hour_17,
       avg(if(hour(start_time) = 18, 1, 0)) AS hour_18,
       avg(if(hour(start_time) = 19, 1, 0)) AS hour_19,
       avg(if(hour(start_time) = 20, 1, 0)) AS hour_20,
       avg(if(hour(start_time) = 21, 1, 0)) AS hour_21,
       avg(if(hour(start_time) = 22, 1, 0)) AS hour_22,
       avg(if(hour(start_time) = 23, 1, 0)) AS hour_23,
       avg(if(fee = 0, 1, 0)) AS free_share,
       avg(if(fee > 0 AND max_players = 2, 1, 0)) AS paid_2,
       avg(if(fee > 0 AND max_players = 3, 1, 0)) AS paid_3,
       avg(if(fee > 0 AND max_players = 5, 1, 0)) AS paid_5,
       avg(if(fee > 0 AND max_players = 10, 1, 0)) AS paid_10,
       avg(if(fee > 0 AND max_players = 25, 1, 0)) AS paid_25,
       avg(if(fee > 0 AND coalesce(max_players, 0) NOT IN (2, 3, 5, 10, 25), 1, 0)) AS paid_other,
       avg(if(fee >= 0, 0, 1)) AS unknown_share
FROM played_games LEFT JOIN tournaments USING (tournament_id)
GROUP BY ALL
HAVING count(*) >= 50
