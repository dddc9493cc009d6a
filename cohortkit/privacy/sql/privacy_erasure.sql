-- uses: device_day, device_id_map, named_installs
WITH requests AS (
    SELECT user_id, erasure.status AS before, before = 'initiated' AS is_open,
           [erasure.events_stage, erasure.devices_stage, erasure.account_stage, erasure.ads_stage,
            erasure.id_map_stage] AS stages
    FROM dim_users WHERE erasure IS NOT NULL
), devices AS (
    SELECT DISTINCT user_id AS owner, idfv AS owned FROM events_client
    WHERE idfv NOT IN ('N/A', '00000000-0000-0000-0000-000000000000')
)
SELECT user_id,
       if(is_open, if(len([s FOR s IN stages IF s <> 'completed']) = 0, 'success', 'failed'),
          before) AS status,
       if(is_open AND stages[1] IS NULL,
          (SELECT count(*) FROM events_client e WHERE e.user_id = r.user_id), 0) AS events_masked,
       if(is_open AND stages[2] IS NULL,
          (SELECT count(*) FROM device_day JOIN devices ON idfv = owned WHERE owner = r.user_id),
          0) AS device_days_deleted,
       if(is_open AND stages[3] IS NULL,
          (SELECT count(*) FROM client_combos c WHERE c.user_id = r.user_id), 0) AS clients_deleted,
       if(is_open AND stages[4] IS NULL,
          (SELECT count(*) FROM named_installs JOIN devices ON device = owned
           WHERE owner = r.user_id), 0) AS installs_masked,
       if(is_open AND stages[5] IS NULL,
          (SELECT count(*) FROM device_id_map JOIN devices ON idfv = owned WHERE owner = r.user_id),
          0) AS id_rows_deleted
FROM requests r
