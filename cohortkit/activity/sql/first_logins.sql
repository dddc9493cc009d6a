-- The first login of each user.
SELECT * FROM login_activity
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY activity_date, platform_id NULLS LAST) = 1
