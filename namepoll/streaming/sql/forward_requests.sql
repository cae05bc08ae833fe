SELECT * FROM {{usable_requests}} WHERE rtype = 1 AND NOT contains(fqdn, '.arpa')
