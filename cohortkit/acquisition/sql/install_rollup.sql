-- uses: report_keys, device_summary
WITH first_users AS (
    SELECT idfv, event_time::DATE > (createdate - INTERVAL 3 HOUR)::DATE AS registered_before
    FROM events_client LEFT JOIN dim_users USING (user_id)
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idfv ORDER BY event_time, event_id) = 1
)
SELECT report_key, source,
       CASE WHEN k.network <> 'UNATTRIBUTED' THEN 'attributed'
            WHEN registered_before THEN 'prior_registrant'
            ELSE 'new_unattributed' END AS existing_user,
       count(*) AS installs, coalesce(sum(day7_bookings), 0) AS day7_bookings,
       coalesce(sum(day30_bookings), 0) AS day30_bookings,
       count(*) FILTER (day7_payer = 1) AS day7_payers,
       count(*) FILTER (day7_retained = 1) AS day7_retained
FROM report_keys k LEFT JOIN device_summary USING (idfv) LEFT JOIN first_users USING (idfv)
WHERE source <> 'spend'
GROUP BY ALL
