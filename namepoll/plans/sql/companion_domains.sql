WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS size
    FROM (SELECT DISTINCT domain, ip FROM {{forward_access}})
    QUALIFY size >= 15
)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared_clients,
       shared_clients / (a.size + b.size - shared_clients) AS jaccard
FROM audiences AS a
JOIN audiences AS b ON a.ip = b.ip AND a.domain < b.domain
GROUP BY a.domain, b.domain, a.size, b.size
HAVING jaccard >= 0.5
