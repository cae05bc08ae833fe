WITH prepared AS (
    SELECT pdate, fqdn, client_ip, rtype, min(sld) AS sld, sum(request_cnt) AS request_cnt
    FROM daily_access
    WHERE fqdn IS NOT NULL AND client_ip IS NOT NULL AND rtype IS NOT NULL AND request_cnt > 0
    GROUP BY ALL
),
late AS (SELECT * FROM {{access_rollup}} WHERE pdate IN (SELECT pdate FROM daily_access))
SELECT pdate, fqdn, if(prepared.request_cnt IS NULL, late.sld, prepared.sld) AS sld,
       client_ip, rtype,
       (coalesce(prepared.request_cnt, 0) + coalesce(late.request_cnt, 0))::BIGINT AS request_cnt,
       coalesce(late.request_cnt, 0) AS added_cnt
FROM prepared
FULL JOIN late USING (pdate, fqdn, client_ip, rtype)
