SELECT ip, request_cnt, sld_cnt, coalesce(slot_cnt, 0) AS slot_cnt
FROM (
    SELECT ip, sum(req)::BIGINT AS request_cnt, count(DISTINCT sld) AS sld_cnt
    FROM {{counted_access}}
    GROUP BY ip
) AS volumes
LEFT JOIN (
    SELECT client_ip AS ip, count(DISTINCT (pdate, pnum)) AS slot_cnt
    FROM interval_access
    WHERE rtype = 1 AND pnum BETWEEN 0 AND 143
    GROUP BY ip
) AS activity USING (ip)
