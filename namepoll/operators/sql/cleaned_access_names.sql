SELECT DISTINCT fqdn,
       regexp_replace(
           translate(trim(fqdn, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '\.$', ''
       ) AS name
FROM daily_access
WHERE fqdn IS NOT NULL
