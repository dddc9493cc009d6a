-- uses: report_keys, spend_rollup
WITH paid AS (
    SELECT report_key, count(*) AS devices FROM report_keys
    WHERE source = 'device' AND network <> 'UNATTRIBUTED' GROUP BY ALL
)
SELECT app_clean, start_date AS event_day, sum(devices)::BIGINT AS installs, sum(cost) AS cost,
       sum(cost) / sum(devices) AS cpi
FROM paid JOIN spend_rollup USING (report_key)
GROUP BY ALL
