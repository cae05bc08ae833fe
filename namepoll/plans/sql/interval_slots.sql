SELECT DISTINCT pdate, pnum, fqdn, client_ip, rtype FROM {{usable_requests}}
