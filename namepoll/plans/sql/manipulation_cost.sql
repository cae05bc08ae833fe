WITH day_weights AS (
    SELECT pdate, list_sort(list(round(weight, 12)::DECIMAL(20, 12))) AS sorted
    FROM {{client_weights}}
    GROUP BY pdate
),
voters AS (
    SELECT pdate, unnest(['lightest', 'median', 'heaviest']) AS voter_kind,
           unnest([sorted[1], sorted[(len(sorted) + 1) // 2], sorted[-1]]) AS exact_weight
    FROM day_weights
)
SELECT pdate, rank::INT AS target_rank, voter_kind, ranking.score::DOUBLE AS score,
       exact_weight::DOUBLE AS weight,
       ((ranking.score * 1000000000000)::HUGEINT // (exact_weight * 1000000000000000)::HUGEINT
           + 1)::BIGINT AS voters_needed
FROM {{exact_ranking}} AS ranking
JOIN voters USING (pdate)
WHERE rank IN (1, 10, 100, 1000, 10000, 100000, 1000000)
