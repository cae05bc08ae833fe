WITH line_counts AS (
    SELECT pdate, count(*) AS line_cnt, count(*) FILTER (NOT is_valid) AS invalid_lines
    FROM {{archive_lines}}
    GROUP BY pdate
),
listed AS (
    SELECT *, count(*) OVER (PARTITION BY pdate, rank) AS holders,
           lag(score) OVER (PARTITION BY pdate ORDER BY rank, domain) AS score_before
    FROM {{ranking_archive_import}}
)
SELECT pdate, line_cnt, invalid_lines, count(domain) AS name_cnt,
       coalesce(max(rank), 0) - count(DISTINCT rank) AS missing_ranks,
       count(DISTINCT rank) FILTER (holders > 1) AS shared_ranks,
       count(*) FILTER (score > score_before) AS order_breaks
FROM line_counts
LEFT JOIN listed USING (pdate)
GROUP BY pdate, line_cnt, invalid_lines
