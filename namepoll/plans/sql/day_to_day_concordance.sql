WITH shared AS (SELECT * FROM {{rank_moves}} WHERE old_rank IS NOT NULL AND new_rank IS NOT NULL),
pairs AS (
    SELECT a.pdate, a.domain = b.domain AS is_same,
           sign(a.old_rank - b.old_rank) * sign(a.new_rank - b.new_rank) AS direction
    FROM shared AS a
    JOIN shared AS b ON a.pdate = b.pdate AND a.domain <= b.domain
)
SELECT pdate, prev_date, count(*) FILTER (is_same) AS shared_cnt,
       count(*) FILTER (direction > 0) AS concordant, count(*) FILTER (direction < 0) AS discordant,
       (concordant - discordant) / nullif(count(*) FILTER (NOT is_same), 0) AS tau
FROM {{release_days}} AS days
LEFT JOIN pairs USING (pdate)
WHERE prev_date IS NOT NULL
GROUP BY pdate, prev_date
