SELECT pdate, ip, max(req)::BIGINT AS max_cnt, count(*) AS fqdn_cnt, sum(req)::BIGINT AS sum_cnt
FROM (SELECT pdate, ip, domain, sum(req) AS req FROM {{forward_access}} GROUP BY ALL)
GROUP BY ALL
