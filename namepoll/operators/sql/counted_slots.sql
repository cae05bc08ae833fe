SELECT pdate, fqdn AS domain, client_ip AS ip, pnum
FROM interval_access
WHERE rtype = 1 AND fqdn IS NOT NULL AND client_ip IS NOT NULL AND pnum BETWEEN 0 AND 143
