WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, idfv FROM events_client
    WHERE user_id IS NOT NULL AND idfv NOT IN ('N/A', '00000000-0000-0000-0000-000000000000')
), reach(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT reach.user_id, b.user_id
    FROM reach JOIN links a ON a.user_id = reach.other JOIN links b ON b.idfv = a.idfv
)
SELECT reach.user_id, min(other) AS group_id, count(DISTINCT other) AS group_users,
       count(DISTINCT idfv) AS group_devices
FROM reach JOIN links ON links.user_id = reach.other
GROUP BY reach.user_id
