SELECT DISTINCT event_id, event_day, event_time, event_name, num_attr1 AS amount,
       'client' AS event_source, idfv, user_id, platform, country,
       if(received_at < '2024-06-01', 1, 2) AS load_run
FROM events_client
WHERE event_name IN ('cashDeposit', 'cashWithdrawal')
