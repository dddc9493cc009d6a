-- uses: click_report_import, phones_by_id
SELECT DISTINCT app_name, platform, click_id, click_date, idfa, idfv, adid, android_id,
       coalesce(a.phone, b.phone) AS synthetic_id, if(a.phone IS NULL, 2, 1) AS match_pass
FROM click_report_import c
LEFT JOIN phones_by_id a ON a.id_type = 'idfa'
    AND a.id = CASE platform WHEN 'ios' THEN idfa WHEN 'android' THEN adid END
LEFT JOIN phones_by_id b ON b.id_type = if(platform = 'ios', 'idfv', 'android_id')
    AND b.id = CASE WHEN platform = 'ios' THEN idfv
                    WHEN platform IN ('android', 'amazon') THEN android_id END
WHERE c.synthetic_id IS NULL AND click_date IS NOT NULL AND coalesce(a.phone, b.phone) IS NOT NULL
