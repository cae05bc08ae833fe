SELECT DISTINCT pdate, pnum, fqdn, client_ip, rtype
FROM {{usable_requests}}
WHERE received_ts <= ts + INTERVAL 2 HOURS
