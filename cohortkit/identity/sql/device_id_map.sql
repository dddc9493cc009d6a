SELECT idfv, id_type, id, min(event_time) AS first_seen
FROM (
    SELECT idfv, event_time,
           unnest(['user_id', 'idfa', 'android_id', 'install_id', 'synthetic_id']) AS id_type,
           unnest([user_id::VARCHAR, idfa, android_id, install_id, synthetic_id]) AS id
    FROM events_client
)
WHERE idfv <> 'N/A' AND id <> 'N/A'
GROUP BY ALL
