WITH pair_record AS (
    SELECT DISTINCT ON (pdate) pdate, req AS max_req, ip AS max_req_ip
    FROM {{eligible_access}}
    ORDER BY req DESC, ip
),
volume_record AS (
    SELECT DISTINCT ON (pdate) pdate, sum_cnt AS max_sum, ip AS max_sum_ip
    FROM {{client_request_stats}}
    ORDER BY sum_cnt DESC, ip
),
diversity_record AS (
    SELECT DISTINCT ON (pdate) pdate, sld_cnt AS max_sld, ip AS max_sld_ip
    FROM {{client_sld_diversity}}
    ORDER BY sld_cnt DESC, ip
)
SELECT *
FROM (SELECT DISTINCT pdate FROM {{counted_access}}) AS days
LEFT JOIN pair_record USING (pdate)
LEFT JOIN volume_record USING (pdate)
LEFT JOIN diversity_record USING (pdate)
