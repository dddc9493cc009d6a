WITH targets AS (
    SELECT user_id, true AS hit FROM dim_users
    WHERE erasure.status = 'initiated' AND erasure.events_stage IS NULL
)
SELECT event_id, event_day, event_name, user_id,
       if(hit, '00000000-0000-0000-0000-000000000000', idfv) AS idfv,
       if(hit, '00000000-0000-0000-0000-000000000000', idfa) AS idfa,
       if(hit, NULL, user_name) AS user_name,
       if(hit AND event_name = 'registerBegin', NULL, str_attr1) AS str_attr1,
       if(hit AND event_name = 'clientError', NULL, str_attr2) AS str_attr2
FROM events_client LEFT JOIN targets USING (user_id)
