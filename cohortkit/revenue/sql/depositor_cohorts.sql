-- uses: ledger, numbered_deposits
WITH aged AS (
    SELECT u.user_id, real_money_date::DATE AS cohort_day, l.event_day - cohort_day AS age,
           DATE '2024-06-29' - cohort_day AS known, l.is_entry, deposit_no,
           if(l.is_deposit OR l.is_withdrawal, coalesce(l.amount, 0), 0) AS net
    FROM dim_users u
    LEFT JOIN ledger l ON l.user_id = u.user_id AND l.event_day <= '2024-06-29'
    LEFT JOIN numbered_deposits d ON d.int_trans_id = l.int_trans_id
    WHERE real_money_date < '2024-06-30'
)
SELECT cohort_day, count(DISTINCT user_id) AS ftds,
       count(*) FILTER (deposit_no = 2 AND age BETWEEN 0 AND 7) AS second_depositors_7d,
       count(*) FILTER (deposit_no = 2 AND age BETWEEN 0 AND 30) AS second_depositors_30d,
       sum(if(age BETWEEN 0 AND 7, net, 0)) AS net_deposits_7d,
       sum(if(age BETWEEN 0 AND 30, net, 0)) AS net_deposits_30d,
       count(DISTINCT user_id) FILTER (known >= 14) AS eligible_w2,
       count(DISTINCT user_id) FILTER (known >= 14 AND is_entry AND age > 7 AND age <= 14)
           AS retained_w2,
       count(DISTINCT user_id) FILTER (known >= 21) AS eligible_w3,
       count(DISTINCT user_id) FILTER (known >= 21 AND is_entry AND age > 14 AND age <= 21)
           AS retained_w3,
       count(DISTINCT user_id) FILTER (known >= 28) AS eligible_w4,
       count(DISTINCT user_id) FILTER (known >= 28 AND is_entry AND age > 21 AND age <= 28)
           AS retained_w4
FROM aged
GROUP BY ALL
