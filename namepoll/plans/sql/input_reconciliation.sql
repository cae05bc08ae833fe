WITH observed AS (
    SELECT pdate, domain, sum(req) AS requests, count(req) AS clients,
           count(*) FILTER (ad IS NULL) AS clients_without_slots,
           count(*) FILTER (req IS NULL) AS clients_without_access,
           count(*) FILTER (ad > req) AS clients_over_slots
    FROM (SELECT pdate, domain, ip, sum(req) AS req FROM {{counted_access}} GROUP BY ALL) AS pairs
    FULL JOIN {{active_duration}} AS durations USING (pdate, domain, ip)
    GROUP BY pdate, domain
),
reported AS (
    SELECT pdate, fqdn AS domain, max(coalesce(request_cnt, 0)) AS request_cnt,
           max(coalesce(client_cnt, 0)) AS client_cnt
    FROM daily_trends
    WHERE rtype = 1
    GROUP BY ALL
)
SELECT pdate, domain, clients_without_slots, clients_without_access, clients_over_slots, CASE
    WHEN requests IS NULL THEN 'none'
    WHEN request_cnt IS NULL THEN 'missing'
    WHEN requests > request_cnt OR clients > client_cnt THEN 'under'
    ELSE 'none'
END AS trend_gap
FROM observed
LEFT JOIN reported USING (pdate, domain)
WHERE clients_without_slots + clients_without_access + clients_over_slots > 0 OR trend_gap <> 'none'
