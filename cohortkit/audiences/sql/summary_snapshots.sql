-- uses: mail_contacts, ledger
-- The summary feed for the run date and for the day before.
WITH members AS (
    SELECT run_date, user_id, real_money_date,
           balance + play_money + deposit_credits AS total_balance
    FROM mail_contacts, unnest([DATE '2024-06-28', DATE '2024-06-29']) AS runs(run_date)
    WHERE mailable AND last_login::DATE >= run_date - 364 AND createdate::DATE <= run_date
), play AS (
    SELECT m.*, min(start_time) AS first_game_time, max(start_time) AS last_game_time,
           first(gametype_id ORDER BY start_time, game_id) AS first_gametype_id
    FROM members m
    LEFT JOIN played_games g ON g.user_id = m.user_id AND start_time::DATE <= run_date
    GROUP BY ALL
)
SELECT p.* EXCLUDE (real_money_date), count(*) FILTER (is_entry) AS signups,
       max(trans_date) FILTER (is_entry) AS last_entry_time,
       coalesce(sum(cash_fee + play_fee + bonus_fee), 0) AS total_entry_fees,
       count(*) FILTER (is_deposit) AS deposit_count,
       max(trans_date) FILTER (is_deposit) AS last_deposit_time
FROM play p
LEFT JOIN ledger l
    ON l.user_id = p.user_id AND trans_date >= real_money_date AND event_day <= run_date
GROUP BY ALL
