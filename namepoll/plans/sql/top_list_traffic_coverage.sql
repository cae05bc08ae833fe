WITH ranking AS {{exact_ranking}},
traffic AS (
    SELECT *, row_number() OVER (PARTITION BY pdate, ip ORDER BY rank NULLS LAST) = 1 AS is_first
    FROM {{forward_access}} AS forward
    LEFT JOIN ranking USING (pdate, domain)
)
SELECT pdate, domain, rank,
       sum(sum(req)) OVER so_far / sum(sum(req)) OVER whole_day AS request_share,
       sum(sum(is_first::INT)) OVER so_far / sum(sum(is_first::INT)) OVER whole_day AS client_share
FROM traffic
GROUP BY pdate, domain, rank
WINDOW whole_day AS (PARTITION BY pdate), so_far AS (PARTITION BY pdate ORDER BY rank NULLS LAST)
QUALIFY rank IS NOT NULL
