-- uses: pacific_ledger
WITH sightings AS (
    SELECT user_id, event_time, idfv, platform, country FROM events_client
    WHERE idfv IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, event_time ORDER BY event_id DESC) = 1
)
SELECT int_trans_id, l.user_id, product_id AS tournament_id, pacific_time AS entry_time,
       cash_fee AS cef, channel, idfv, platform, country
FROM pacific_ledger l ASOF JOIN sightings s ON l.user_id = s.user_id AND pacific_time >= event_time
WHERE is_entry
