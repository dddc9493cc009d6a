-- uses: mail_contacts
SELECT user_id,
       if(list_contains(tags, 'LAPSED'), 'Y', 'N') AS tag_lapsed,
       if(list_contains(tags, 'HIGH_ROLLER'), 'Y', 'N') AS tag_high_roller,
       if(list_contains(tags, 'NO_PROMO'), 'Y', 'N') AS tag_no_promo,
       if(list_contains(tags, 'DEPOSITOR'), 'Y', 'N') AS tag_depositor,
       if((universe & 1) = 1, 'Y', 'N') AS universe_guest,
       if((universe >> 1 & 1) = 1, 'Y', 'N') AS universe_new_member,
       if((universe >> 3 & 1) = 1, 'Y', 'N') AS universe_qa,
       if((universe >> 4 & 1) = 1, 'Y', 'N') AS universe_international,
       if((universe >> 5 & 1) = 1, 'Y', 'N') AS universe_domestic,
       if((universe >> 6 & 1) = 1, 'Y', 'N') AS universe_employee,
       if((universe >> 7 & 1) = 1, 'Y', 'N') AS universe_premier,
       if((universe >> 25 & 1) = 1, 'Y', 'N') AS universe_club_member,
       if((universe >> 26 & 1) = 1, 'Y', 'N') AS universe_club_silver,
       if((universe >> 27 & 1) = 1, 'Y', 'N') AS universe_club_gold,
       if((universe >> 28 & 1) = 1, 'Y', 'N') AS universe_club_platinum,
       if((universe >> 29 & 1) = 1, 'Y', 'N') AS universe_practice,
       if((universe >> 30 & 1) = 1, 'Y', 'N') AS universe_cash
FROM mail_contacts
WHERE mailable AND last_login >= '2023-07-01'
