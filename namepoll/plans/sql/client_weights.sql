SELECT pdate, ip, sld_cnt, nor_sld, sum_cnt, nor_sum, sqrt(nor_sld * nor_sum) AS weight
FROM (
    SELECT *, ln(1 + sum_cnt) / ln(1 + max(sum_cnt) OVER (PARTITION BY pdate)) AS nor_sum
    FROM {{client_request_stats}}
) AS volumes
JOIN (
    SELECT *, ln(1 + sld_cnt) / ln(1 + max(sld_cnt) OVER (PARTITION BY pdate)) AS nor_sld
    FROM {{client_sld_diversity}}
) AS diversity USING (pdate, ip)
