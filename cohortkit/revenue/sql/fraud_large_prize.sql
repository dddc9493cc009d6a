-- uses: ledger
WITH pots AS (
    SELECT product_id AS tournament_id, sum(cash_fee + play_fee) AS pot FROM ledger GROUP BY ALL
)
SELECT tournament_id, reg_close::DATE AS close_day, type_name, game_name,
       if(type_name = 'Open Entry', purse, pot * prize_percent * 0.01) AS prize
FROM tournaments LEFT JOIN pots USING (tournament_id)
WHERE reg_close IS NOT NULL AND (type_name = 'Open Entry' AND fee > 0 AND purse >= 2100
                                 OR type_name = 'Progressive' AND prize >= 1000)
