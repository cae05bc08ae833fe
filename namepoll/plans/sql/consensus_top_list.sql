WITH entries AS (
    SELECT pdate, name, rank FROM {{comparable_ranking}} WHERE rank <= 1000000
    UNION ALL
    SELECT pdate, name, rank FROM {{comparable_peers}}
),
totals AS (
    SELECT pdate, name AS domain, count(*) AS list_cnt, min(rank) AS best_rank,
           sum(1000000000000 // rank) AS units
    FROM entries
    GROUP BY ALL
)
SELECT pdate, domain, list_cnt, best_rank, units / 1e12 AS score,
       row_number() OVER (PARTITION BY pdate ORDER BY units DESC, domain) AS rank
FROM totals
QUALIFY rank <= 1000000
