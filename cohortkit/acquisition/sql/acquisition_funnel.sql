-- uses: device_attribution, install_type, registrants, ledger
WITH devices AS (
    SELECT network, install_day, count(*) AS installs,
           count(*) FILTER (t.install_type = 'Legacy') AS installs_legacy
    FROM device_attribution LEFT JOIN install_type t USING (idfv) GROUP BY ALL
), users AS (
    SELECT r.*, count(*) FILTER (is_deposit) AS deposits,
           sum(cash_fee) FILTER (is_entry AND event_day - install_day BETWEEN 0 AND 30) AS fees
    FROM registrants r LEFT JOIN ledger USING (user_id) GROUP BY ALL
), play AS (
    SELECT user_id, count(finish_time) AS games FROM played_games GROUP BY ALL
)
SELECT d.*, installs - installs_legacy AS installs_new, count(user_id) AS registrations,
       count(*) FILTER (games >= 1) AS p1_players, count(*) FILTER (games >= 2) AS p2_players,
       count(deposit_day) AS ftds, count(*) FILTER (deposit_day = install_day) AS ftds_d0,
       count(*) FILTER (deposit_day - install_day BETWEEN 0 AND 7) AS ftds_d7,
       count(*) FILTER (deposit_day - install_day BETWEEN 0 AND 30) AS ftds_d30,
       count(*) FILTER (deposits >= 2) AS second_depositors, count(fees) AS umps_d30,
       coalesce(sum(fees), 0) AS cef_d30
FROM devices d LEFT JOIN users USING (network, install_day) LEFT JOIN play USING (user_id)
GROUP BY ALL
