WITH lists AS (
    SELECT 'own' AS list_name, pdate, name, rank FROM {{comparable_ranking}}
    UNION ALL
    SELECT 'peer:' || list_name, pdate, name, rank FROM {{comparable_peers}}
),
days AS (
    SELECT *, lag(pdate) OVER (PARTITION BY list_name ORDER BY pdate) AS prev_date
    FROM (SELECT DISTINCT list_name, pdate FROM lists)
    QUALIFY prev_date IS NOT NULL
),
followed AS (
    SELECT days.*, later.rank, earlier.rank AS old_rank
    FROM days
    JOIN lists AS later USING (list_name, pdate)
    LEFT JOIN lists AS earlier
        ON (earlier.list_name, earlier.pdate, earlier.name) = (days.list_name, prev_date, later.name)
)
SELECT list_name, pdate, depth, prev_date, count(*) FILTER (rank <= depth) AS listed_cnt,
       count(*) FILTER (rank <= depth AND old_rank <= depth) AS kept_cnt,
       kept_cnt / nullif(listed_cnt, 0) AS kept_share
FROM followed, {{list_depths}}
GROUP BY list_name, pdate, depth, prev_date
