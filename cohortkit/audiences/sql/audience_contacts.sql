-- uses: mail_contacts
WITH opted AS (
    SELECT *, [p.category_id FOR p IN email_preferences IF p.value = 1] AS categories
    FROM mail_contacts WHERE last_login >= '2023-07-01'
)
SELECT user_id, email_address,
       if(categories && [1, 2, 3, 4, 5, 6] AND user_banned = 0 AND NOT deleted, 'I', 'O')
           AS permission_status,
       if(1 IN categories, 'Y', 'N') AS opt_tournament,
       if(2 IN categories, 'Y', 'N') AS opt_win_notify, if(3 IN categories, 'Y', 'N') AS opt_promo,
       if(4 IN categories, 'Y', 'N') AS opt_challenge, if(5 IN categories, 'Y', 'N') AS opt_survive,
       try(decode(city)) AS city,
       if(regexp_matches(birthdate, '^(0000|[^-]*-00|[^-]*-[^-]*-00)(-|$)'), '', birthdate)
           AS birthdate
FROM opted
