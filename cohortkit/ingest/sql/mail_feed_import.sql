WITH split AS (
    SELECT file_path, line_no, split_part(file_path, '/', -1) AS file_name,
           [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS f
    FROM landed_lines
    WHERE feed = 'mail'
), headed AS (
    SELECT *, arg_min(f, line_no) OVER file AS header
    FROM split
    WINDOW file AS (PARTITION BY file_path)
    QUALIFY line_no > min(line_no) OVER file AND min(len(f)) OVER file = max(len(f)) OVER file
), records AS (
    SELECT file_name, map(header, f) AS r FROM headed
)
SELECT file_name,
       lower(regexp_replace(regexp_replace(split_part(file_name, '.', 1), '^\d+_', ''),
                            '_\d+', '', 'g')) AS kind,
       try_cast(regexp_extract(r['riid'], '^\d{1,18}$') AS BIGINT) AS riid,
       nullif(r['customer_id'], '') AS customer_id,
       try_cast(regexp_extract(r['campaign_id'], '^\d{1,18}$') AS BIGINT) AS campaign_id,
       try_strptime(regexp_extract(r['event_captured_dt'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                    '%Y-%m-%d %H:%M:%S') AS event_captured_dt,
       nullif(r['email'], '') AS email, nullif(r['reason'], '') AS reason,
       nullif(r['offer_url'], '') AS offer_url
FROM records
WHERE kind IN ('bounce', 'click', 'fail', 'launch_state', 'open', 'program', 'sent')
