WITH sorted AS (
    SELECT trans_type, amount, row_number() OVER (PARTITION BY trans_type ORDER BY amount) AS nth,
           count(*) OVER (PARTITION BY trans_type) AS n
    FROM internal_transactions WHERE amount IS NOT NULL
)
SELECT trans_type, n, sum(amount) AS total, avg(amount) AS mean_amount, min(amount) AS min_amount,
       if(n < 4, 0, median(amount::DOUBLE) FILTER (nth <= n // 2)) AS p25,
       median(amount::DOUBLE) AS median_amount,
       if(n < 4, 0, median(amount::DOUBLE) FILTER (nth > n - n // 2)) AS p75,
       max(amount) AS max_amount, if(n <= 2, 0, stddev_samp(amount)) AS stddev_amount
FROM sorted
GROUP BY trans_type, n
