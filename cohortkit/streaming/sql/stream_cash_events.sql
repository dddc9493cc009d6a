-- uses: distinct_events
SELECT app_name, event_day, event_name, count(*) AS events, coalesce(sum(num_attr1), 0) AS amount,
       count(DISTINCT user_id) AS users
FROM distinct_events
WHERE event_name IN ('cashDeposit', 'cashWithdrawal')
GROUP BY ALL
