WITH subnets AS {{client_subnets}},
subnet_access AS (
    SELECT pdate, fqdn, sld, subnet AS client_ip, rtype, request_cnt
    FROM daily_access
    JOIN subnets ON client_ip = ip
),
subnet_slots AS (
    SELECT pdate, fqdn, subnet AS client_ip, rtype, pnum
    FROM interval_access
    JOIN subnets ON client_ip = ip
)
SELECT * FROM (
    WITH daily_access AS (SELECT * FROM subnet_access),
    interval_access AS (SELECT * FROM subnet_slots)
    SELECT * FROM {{daily_full_ranking}}
)
