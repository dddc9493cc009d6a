-- uses: device_id_map
WITH logins AS (
    SELECT m.* FROM device_id_map m JOIN dim_users ON id = user_id::VARCHAR
    WHERE id_type = 'user_id' AND erasure.status = 'initiated' AND erasure.id_map_stage IS NULL
), direct AS (
    SELECT idfv FROM logins WHERE idfv <> '00000000-0000-0000-0000-000000000000'
), linked AS (
    SELECT b.idfv
    FROM direct JOIN device_id_map a USING (idfv) JOIN device_id_map b USING (id_type, id)
    WHERE id_type = 'synthetic_id' AND b.idfv <> '00000000-0000-0000-0000-000000000000'
)
SELECT * FROM device_id_map WHERE idfv NOT IN (FROM direct UNION FROM linked)
EXCEPT
SELECT * FROM logins
