WITH ranking AS {{daily_full_ranking}}
SELECT *
FROM (
    SELECT pdate, domain, score, ranking.rank AS full_rank,
           row_number() OVER (PARTITION BY pdate ORDER BY ranking.rank) AS rank
    FROM ranking
    WHERE domain NOT IN (SELECT domain FROM {{covering_entries}} WHERE category IN ('cdn', 'api'))
)
WHERE rank <= 1000000
