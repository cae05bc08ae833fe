WITH counted AS {{counted_access}},
names AS {{cleaned_access_names}},
matched AS (
    SELECT pdate, suffix_rule, name, ip, req
    FROM counted
    JOIN names ON domain = fqdn
    JOIN {{matching_rules}} AS matching USING (name)
)
SELECT pdate, suffix_rule, count(DISTINCT name) AS fqdn_cnt, count(DISTINCT ip) AS client_cnt,
       coalesce(sum(req), 0)::BIGINT AS request_cnt,
       avg((count(req) > 0)::INT) OVER (PARTITION BY pdate) AS day_coverage
FROM (SELECT * FROM (SELECT DISTINCT pdate FROM counted), suffix_rules) AS grid
LEFT JOIN matched USING (pdate, suffix_rule)
GROUP BY pdate, suffix_rule
