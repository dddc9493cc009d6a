-- The ledger with each row's day, channel and kind, and its amounts by kind with null as 0.
SELECT t.*, trans_date::DATE AS event_day,
       CASE WHEN c.device IS NULL THEN 'desktop'
            WHEN c.platform IN ('skill-app', 'skill-sprint') THEN 'app'
            ELSE 'moweb' END AS channel,
       trans_type = 'SIGNUP' AS is_entry, trans_type = 'WINNINGS' AS is_prize,
       trans_type ILIKE '%deposit%' AS is_deposit, trans_type ILIKE '%withdraw%' AS is_withdrawal,
       if(is_entry, -coalesce(amount, 0), 0) AS cash_fee,
       if(is_entry, -coalesce(play_money_amount, 0), 0) AS play_fee,
       if(is_entry, -coalesce(deposit_credits_amount, 0), 0) AS bonus_fee,
       if(is_prize, coalesce(amount, 0), 0) AS won,
       if(is_deposit, coalesce(amount, 0), 0) AS deposited,
       if(is_withdrawal, coalesce(amount, 0), 0) AS withdrawn
FROM internal_transactions t LEFT JOIN client_combos c USING (client_id)
