WITH volumes AS (
    SELECT pdate, domain, sum(req)::BIGINT AS request_cnt, count(DISTINCT ip) AS client_cnt
    FROM {{counted_access}}
    GROUP BY ALL
)
SELECT pdate, domain, rank, request_cnt,
       row_number() OVER (PARTITION BY pdate ORDER BY request_cnt DESC, domain) AS request_rank,
       client_cnt,
       row_number() OVER (PARTITION BY pdate ORDER BY client_cnt DESC, domain) AS client_rank
FROM {{exact_ranking}} AS ranking
JOIN volumes USING (pdate, domain)
