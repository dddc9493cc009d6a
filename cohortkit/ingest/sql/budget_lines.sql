WITH split AS (SELECT string_split(line, ',') AS f FROM landed_lines WHERE feed = 'budget')
SELECT try_cast(regexp_extract(f[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS event_day,
       if(f[2] = 'Lantern Mobile', 'LANTERN', f[2]) AS app_name,
       try_cast(regexp_extract(f[3], '^\d{1,12}\.\d\d$') AS DECIMAL(18, 2)) AS forecast_iap,
       try_cast(regexp_extract(f[4], '^\d{1,12}\.\d\d$') AS DECIMAL(18, 2)) AS forecast_ad
FROM split
WHERE len(f) = 4 AND event_day IS NOT NULL
