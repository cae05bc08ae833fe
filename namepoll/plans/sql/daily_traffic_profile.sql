WITH counted AS (
    SELECT *, min(pdate) OVER (PARTITION BY domain) AS name_since,
           min(pdate) OVER (PARTITION BY sld) AS sld_since
    FROM {{counted_access}}
),
day_before AS (SELECT DISTINCT pdate + 1 AS pdate, ip, true AS was_there FROM counted)
SELECT pdate, sum(req)::BIGINT AS request_cnt, count(DISTINCT ip) AS client_cnt,
       count(DISTINCT domain) AS fqdn_cnt, count(DISTINCT sld) AS sld_cnt,
       count(DISTINCT ip) FILTER (was_there) AS returning_clients,
       count(DISTINCT domain) FILTER (name_since = pdate) AS new_fqdns,
       count(DISTINCT sld) FILTER (sld_since = pdate) AS new_slds
FROM counted
LEFT JOIN day_before USING (pdate, ip)
GROUP BY pdate
