-- uses: report_keys, device_summary
SELECT report_key, count(*) AS payers,
       sum(COLUMNS('^(day\d+)_retained$'))::BIGINT AS "\1_payers_retained"
FROM report_keys JOIN device_summary USING (idfv)
WHERE todate_payer = 1
GROUP BY ALL
