SELECT pdate, domain, min(sld) AS sld, ip, sum(req)::BIGINT AS req
FROM {{counted_access}} AS counted
SEMI JOIN {{eligible_domains}} AS eligible USING (pdate, domain)
GROUP BY pdate, domain, ip
