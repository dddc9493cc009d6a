-- uses: ledger, numbered_deposits
WITH daily AS (
    SELECT user_id, event_day, sum(cash_fee) AS cef, sum(play_fee) AS pef,
           count(*) FILTER (cash_fee <> 0) AS cgp, bool_or(cash_fee <> 0)::INT AS ump,
           sum(won) AS winnings, sum(deposited) AS deposits, -sum(withdrawn) AS withdrawals,
           sum(cash_fee - won) AS nar, sum(if(channel = 'desktop', cash_fee, 0)) AS cef_desktop,
           sum(if(channel = 'moweb', cash_fee, 0)) AS cef_moweb,
           sum(if(channel = 'app', cash_fee, 0)) AS cef_app
    FROM ledger WHERE is_entry OR is_prize OR is_deposit OR is_withdrawal GROUP BY ALL
)
SELECT d.*, nar * cef_desktop / nullif(cef, 0) AS nar_desktop,
       nar * cef_moweb / nullif(cef, 0) AS nar_moweb, nar * cef_app / nullif(cef, 0) AS nar_app,
       a.event_day AS ftd_date, a.deposited AS ftd_amount,
       b.event_day AS ftd2_date, b.deposited AS ftd2_amount
FROM daily d
LEFT JOIN numbered_deposits a
    ON a.user_id = d.user_id AND a.deposit_no = 1 AND a.event_day <= d.event_day
LEFT JOIN numbered_deposits b
    ON b.user_id = d.user_id AND b.deposit_no = 2 AND b.event_day <= d.event_day
