WITH devices AS (
    SELECT idfv, max(device_model) AS device_model FROM events_client
    WHERE idfv IS NOT NULL GROUP BY idfv
), attempts AS (
    SELECT idfv, chars_dropped, regexp_replace(device_model, '^[^ ]* ', '') AS code,
           replace(upper(left(code, greatest(length(code) - chars_dropped, 0))), '-', '') AS tried
    FROM devices, range(3) AS steps(chars_dropped)
), hits AS (
    SELECT idfv, chars_dropped, catalog_id, brand, category,
           try_strptime(regexp_extract(released, '^\d{4} [A-Z][a-z]{2}$'), '%Y %b')::DATE
               AS release_date,
           try_cast(regexp_extract(display_resolution, '^(\d{1,5})x\d{1,5}$', 1) AS BIGINT)
               * try_cast(split_part(display_resolution, 'x', 2) AS BIGINT) AS num_pixels
    FROM attempts JOIN device_catalog ON tried = replace(upper(model_code), '-', '') AND tried <> ''
    QUALIFY row_number() OVER (
        PARTITION BY idfv ORDER BY chars_dropped, release_date NULLS LAST, catalog_id) = 1
)
SELECT * FROM devices LEFT JOIN hits USING (idfv)
