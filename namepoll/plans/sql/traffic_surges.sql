WITH audiences AS (
    SELECT pdate, fqdn AS domain, max(client_cnt) AS client_cnt
    FROM daily_trends
    WHERE rtype = 1 AND client_cnt > 0 AND NOT contains(fqdn, '.arpa')
    GROUP BY pdate, fqdn
),
looking_back AS (SELECT *, pdate - unnest([1, 2, 3]) AS earlier_day FROM audiences)
SELECT today.pdate, today.domain, today.client_cnt,
       quantile_disc(coalesce(earlier.client_cnt, 0), 0.5) AS baseline
FROM looking_back AS today
LEFT JOIN audiences AS earlier ON earlier.pdate = earlier_day AND earlier.domain = today.domain
WHERE earlier_day IN (SELECT pdate FROM daily_trends)
GROUP BY today.pdate, today.domain, today.client_cnt
HAVING count(*) = 3 AND today.client_cnt >= greatest(15, 5 * baseline)
