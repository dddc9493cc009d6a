-- uses: distinct_events
WITH shown AS (
    SELECT app_name, event_day, split_part(str_attr1, '|', 1) AS source,
           split_part(str_attr1, '|', 4) AS format,
           try_cast(regexp_extract(split_part(str_attr2, '|', 3), '^\d{1,9}(\.\d{1,4})?$')
                    AS DECIMAL(18, 4)) AS price
    FROM distinct_events WHERE event_name = 'adImpression' AND idfv IS NOT NULL
)
SELECT app_name, event_day, source, count(*) AS impressions,
       coalesce(sum(price) FILTER (format = 'Banner' OR price <= 2), 0) AS revenue
FROM shown
WHERE format IN ('Banner', 'Fullscreen', 'Rewarded Video')
GROUP BY ALL
