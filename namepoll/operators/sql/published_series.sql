-- Needs held_back(pdate).
WITH archived AS {{ranking_archive_import}},
lists AS (
    SELECT * FROM archived WHERE rank <= 1000000
    UNION ALL
    SELECT * FROM {{daily_full_ranking}}
    WHERE rank <= 1000000 AND pdate NOT IN (SELECT pdate FROM archived UNION SELECT pdate FROM held_back)
),
days AS (SELECT pdate, lag(pdate) OVER (ORDER BY pdate) AS prev_date FROM lists GROUP BY pdate)
SELECT lists.*, earlier.rank AS prev_rank
FROM lists
JOIN days USING (pdate)
LEFT JOIN lists AS earlier ON earlier.pdate = prev_date AND earlier.domain = lists.domain
