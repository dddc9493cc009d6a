-- uses: ledger
SELECT event_day, gametype_id, sum(cash_fee - won) / nullif(sum(cash_fee), 0) AS margin
FROM ledger JOIN tournaments ON tournament_id = product_id
WHERE (is_entry OR is_prize) AND gametype_id IS NOT NULL
GROUP BY ALL
