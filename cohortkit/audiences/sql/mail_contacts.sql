-- The accounts that the mail service knows, with the address that it is given.
SELECT *, email ILIKE '%@deleted.invalid%' AS deleted,
       if(deleted, user_id || '@donotreply.example', email) AS email_address,
       user_banned = 0 AND email_suppressed IS NOT TRUE AND NOT deleted AS mailable
FROM dim_users
WHERE email NOT ILIKE '%@donotreply.example%'
