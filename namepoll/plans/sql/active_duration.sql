SELECT pdate, domain, ip, count(DISTINCT pnum)::INT AS ad
FROM {{counted_slots}}
GROUP BY ALL
