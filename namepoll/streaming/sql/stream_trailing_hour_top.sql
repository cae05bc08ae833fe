SELECT window_end, fqdn AS domain, count(DISTINCT client_ip) AS client_cnt, count(*) AS request_cnt,
       (row_number() OVER (PARTITION BY window_end ORDER BY client_cnt DESC, fqdn))::INT AS rank
FROM (
    SELECT *, pdate + to_minutes(10 * (pnum + unnest(range(1, 7)))) AS window_end
    FROM {{forward_requests}}
)
GROUP BY window_end, fqdn
QUALIFY rank <= 10
