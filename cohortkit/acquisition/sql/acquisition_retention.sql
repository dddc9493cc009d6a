-- uses: registrants, ledger
WITH judged AS (
    SELECT network, horizon, install_day + horizon <= '2024-06-29' AS is_player,
           deposit_day + horizon <= '2024-06-29' AS is_payer,
           EXISTS (FROM played_games g WHERE g.user_id = r.user_id
                   AND start_time::DATE = install_day + horizon) AS played,
           EXISTS (FROM ledger l WHERE l.user_id = r.user_id AND is_entry
                   AND event_day = deposit_day + horizon) AS entered
    FROM registrants r, unnest([1, 2, 3, 7, 14, 30, 60, 90, 180]) AS horizons(horizon)
)
SELECT network, horizon, count(*) FILTER (is_player) AS players_eligible,
       count(*) FILTER (is_player AND played) AS players_retained,
       count(*) FILTER (is_payer) AS payers_eligible,
       count(*) FILTER (is_payer AND entered) AS payers_retained
FROM judged
GROUP BY ALL
