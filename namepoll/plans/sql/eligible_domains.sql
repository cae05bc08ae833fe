SELECT pdate, fqdn AS domain, request_cnt AS req, client_cnt AS ip
FROM daily_trends
WHERE rtype = 1 AND request_cnt >= 15 AND client_cnt >= 15 AND NOT contains(fqdn, '.arpa')
