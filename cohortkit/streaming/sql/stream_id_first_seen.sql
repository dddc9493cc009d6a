SELECT coalesce(idfv, 'N/A') AS idfv, coalesce(user_id::VARCHAR, 'N/A') AS user_key,
       coalesce(idfa, 'N/A') AS idfa, coalesce(android_id, 'N/A') AS android_id,
       coalesce(install_id, 'N/A') AS install_id, coalesce(synthetic_id, 'N/A') AS synthetic_id,
       min(event_time) AS first_seen
FROM events_client
GROUP BY 1, 2, 3, 4, 5, 6
