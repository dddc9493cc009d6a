-- uses: ledger
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY trans_date, int_trans_id) AS deposit_no
FROM ledger
WHERE is_deposit
