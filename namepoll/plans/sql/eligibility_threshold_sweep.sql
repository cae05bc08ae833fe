WITH swept AS (SELECT *, unnest([1, 5, 15, 50, 100, 1000]) AS threshold FROM daily_trends),
passed AS (
    SELECT DISTINCT pdate, threshold, fqdn AS domain
    FROM swept
    WHERE rtype = 1 AND NOT contains(fqdn, '.arpa')
        AND request_cnt >= threshold AND client_cnt >= threshold
),
pairs AS (SELECT pdate, domain, ip, sum(req) AS req FROM {{counted_access}} GROUP BY ALL)
SELECT pdate, threshold, count(DISTINCT domain) AS domain_cnt, count(ip) AS pair_cnt,
       count(DISTINCT ip) AS client_cnt, coalesce(sum(req), 0)::BIGINT AS request_cnt
FROM (SELECT DISTINCT pdate, threshold FROM swept) AS grid
LEFT JOIN passed USING (pdate, threshold)
LEFT JOIN pairs USING (pdate, domain)
GROUP BY pdate, threshold
