WITH judged AS (
    SELECT 'daily_trends' AS table_name, pdate, fqdn, rtype, NULL AS client_ip, NULL AS pnum,
           request_cnt IS NULL OR client_cnt IS NULL AS has_null,
           request_cnt < 1 OR client_cnt < 1 OR client_cnt > request_cnt AS is_bad
    FROM daily_trends
    UNION ALL
    SELECT 'daily_access', pdate, fqdn, rtype, client_ip, NULL,
           sld IS NULL OR client_ip IS NULL OR request_cnt IS NULL, request_cnt < 1
    FROM daily_access
    UNION ALL
    SELECT 'interval_access', pdate, fqdn, rtype, client_ip, pnum,
           client_ip IS NULL, pnum NOT BETWEEN 0 AND 143
    FROM interval_access
)
SELECT table_name, pdate, count(*) AS row_cnt,
       count(*) FILTER (has_null OR fqdn IS NULL OR rtype IS NULL) AS null_rows,
       count(*) FILTER (rtype <> 1) AS other_rtype_rows,
       count(*) FILTER (is_bad) AS bad_value_rows,
       count(*) - count(DISTINCT (fqdn, rtype, client_ip, pnum)) AS surplus_rows
FROM judged
GROUP BY table_name, pdate
