-- uses: timely_events
SELECT app_name, date_trunc('hour', event_time) AS hour_start, count(*) AS row_count,
       count(synthetic_id) AS identified_rows,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_rows,
       max(received_at) AS last_received
FROM timely_events
GROUP BY ALL
