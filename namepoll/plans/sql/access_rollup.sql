WITH requests AS {{usable_requests}},
names AS (SELECT DISTINCT fqdn AS name FROM requests)
SELECT pdate, fqdn, sld, client_ip, rtype, count(*) AS request_cnt
FROM requests
JOIN {{derived_slds}} AS derived ON fqdn = name
GROUP BY ALL
