-- The partner's install rows with the id under which their device sends events.
SELECT *, if(platform = 'ios', idfv, md5(android_id)) AS device FROM ad_partner_installs
