-- uses: report_records
-- Click and impression records with their device ids and phone.
WITH ids AS (
    SELECT *, feed || '_identifiers.' AS prefix,
           upper(nullif(if(length(r[prefix || 'idfa']) = 36, r[prefix || 'idfa'], NULL),
                        '00000000-0000-0000-0000-000000000000')) AS idfa,
           upper(nullif(if(length(r[prefix || 'idfv']) = 36, r[prefix || 'idfv'], NULL),
                        '00000000-0000-0000-0000-000000000000')) AS idfv,
           r[prefix || 'android_id'] AS android_id,
           coalesce(r[prefix || 'adid'], r[prefix || 'device_id']) AS adid
    FROM report_records
), phones AS (
    SELECT id, min(synthetic_id) AS synthetic_id
    FROM (SELECT unnest([idfa, idfv, android_id]) AS id, synthetic_id FROM events_client)
    WHERE id <> '00000000-0000-0000-0000-000000000000'
    GROUP BY id
)
SELECT ids.*, synthetic_id
FROM ids LEFT JOIN phones ON id = coalesce(idfa, idfv, android_id, adid)
