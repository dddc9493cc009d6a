-- The smallest phone seen with each device id, by the event column that carried the id.
SELECT id_type, id, min(synthetic_id) AS phone
FROM (
    SELECT synthetic_id, unnest(['idfa', 'idfv', 'android_id']) AS id_type,
           unnest([idfa, idfv, android_id]) AS id
    FROM events_client
)
WHERE id <> '00000000-0000-0000-0000-000000000000'
GROUP BY ALL
