WITH judged AS (
    SELECT *, pdate = min(pdate) OVER (PARTITION BY sld, domain)
           AND count(DISTINCT ip) OVER (PARTITION BY pdate, sld, domain) = 1 AS is_throwaway
    FROM {{counted_access}}
    WHERE NOT contains(sld, '.arpa')
)
SELECT pdate, sld, count(DISTINCT domain) AS fqdn_cnt,
       count(DISTINCT domain) FILTER (is_throwaway) AS throwaway_cnt,
       count(DISTINCT ip) FILTER (is_throwaway) AS client_cnt
FROM judged
GROUP BY pdate, sld
HAVING throwaway_cnt >= 15 AND throwaway_cnt >= fqdn_cnt / 2
