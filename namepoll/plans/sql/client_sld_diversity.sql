SELECT pdate, ip, count(DISTINCT sld) AS sld_cnt
FROM {{counted_access}}
WHERE NOT contains(sld, '.arpa')
GROUP BY ALL
