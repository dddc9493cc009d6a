-- uses: spend_report_import
-- Every spelling of a network, in installs or in spend, with its clean name.
SELECT spelling,
       CASE WHEN contains(upper(spelling), 'GULL') THEN 'GULLWING'
            WHEN regexp_matches(upper(spelling), '(?s)FERN.*PATH') THEN 'FERNPATH'
            WHEN starts_with(upper(spelling), 'CLIPWAVE') THEN 'CLIPWAVE'
            ELSE regexp_replace(
                regexp_replace(upper(spelling), '[-–] ?(IOS|ANDROID|AMAZON)', '', 'g'),
                '[^A-Z0-9]', '', 'g') END AS network
FROM (
    SELECT network_name AS spelling FROM ad_partner_installs
    UNION SELECT source FROM spend_report_import
)
