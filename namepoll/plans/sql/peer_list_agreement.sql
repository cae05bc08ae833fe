WITH own AS (SELECT * FROM {{comparable_ranking}}, {{list_depths}}),
peers AS (SELECT * FROM {{comparable_peers}}, {{list_depths}}),
shared AS (
    SELECT list_name, pdate, depth,
           row_number() OVER (PARTITION BY list_name, pdate, depth ORDER BY own.rank, name)
           - row_number() OVER (PARTITION BY list_name, pdate, depth ORDER BY peers.rank, name)
               AS difference
    FROM peers
    JOIN own USING (pdate, depth, name)
    WHERE own.rank <= depth AND peers.rank <= depth
)
SELECT list_name, pdate, depth, own_cnt, peer_cnt, count(difference) AS shared_cnt,
       1 - 6 * sum(difference * difference) / nullif(pow(shared_cnt, 3) - shared_cnt, 0) AS spearman
FROM (
    SELECT list_name, pdate, depth, count(*) FILTER (rank <= depth) AS peer_cnt
    FROM peers
    GROUP BY ALL
) AS peer_sizes
JOIN (
    SELECT pdate, depth, count(*) FILTER (rank <= depth) AS own_cnt FROM own GROUP BY ALL
) AS own_sizes USING (pdate, depth)
LEFT JOIN shared USING (list_name, pdate, depth)
GROUP BY list_name, pdate, depth, own_cnt, peer_cnt
