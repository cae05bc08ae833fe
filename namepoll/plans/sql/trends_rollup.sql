SELECT pdate, fqdn, rtype, count(*) AS request_cnt, count(DISTINCT client_ip) AS client_cnt
FROM {{usable_requests}}
GROUP BY ALL
