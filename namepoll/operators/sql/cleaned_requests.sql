SELECT DISTINCT *, ts::DATE AS pdate, (hour(ts) * 6 + minute(ts) // 10)::INT AS pnum,
       regexp_replace(
           translate(trim(qname, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '\.$', ''
       ) AS fqdn
FROM dns_requests
