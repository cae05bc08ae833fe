SELECT pdate, fqdn AS domain, sld, client_ip AS ip, request_cnt AS req
FROM daily_access
WHERE rtype = 1 AND fqdn IS NOT NULL AND client_ip IS NOT NULL AND request_cnt > 0
