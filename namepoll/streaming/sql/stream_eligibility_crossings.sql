WITH progress AS (
    SELECT pdate, fqdn AS domain, ts, count(*) OVER so_far AS requests,
           count(DISTINCT client_ip) OVER so_far AS clients
    FROM {{forward_requests}}
    WINDOW so_far AS (PARTITION BY pdate, fqdn ORDER BY ts)
)
SELECT pdate, domain, min(ts) AS eligible_ts, max(requests) AS request_cnt,
       max(clients) AS client_cnt
FROM progress
WHERE requests >= 15 AND clients >= 15
GROUP BY ALL
