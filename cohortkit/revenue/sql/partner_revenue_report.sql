-- uses: ledger
WITH daily AS (
    SELECT user_id, event_day,
           CASE advertiser_id WHEN 'pa101' THEN 'mailbox' WHEN 'pa102' THEN 'rewards'
                              ELSE 'points' END AS partner,
           partnertag, sum(cash_fee) AS entry_fee_real, sum(play_fee) AS entry_fee_credit
    FROM ledger JOIN dim_users USING (user_id)
    WHERE is_entry AND advertiser_id IN ('pa101', 'pa102', 'pa103', 'pa104')
    GROUP BY ALL
)
SELECT *, entry_fee_real + entry_fee_credit AS entry_fee_total,
       (entry_fee_real * if(partner = 'points', 0.35, 0.0542))::DOUBLE AS revenue,
       if(partner = 'points', entry_fee_real * 4, NULL) AS reward_points
FROM daily
WHERE partner <> 'points' OR entry_fee_real > 0
