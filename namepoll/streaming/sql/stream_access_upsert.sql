SELECT pdate, fqdn, client_ip, rtype, count(*) AS request_cnt,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {{usable_requests}}
GROUP BY ALL
