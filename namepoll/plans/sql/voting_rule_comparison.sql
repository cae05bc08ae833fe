WITH ballots AS {{exact_ballots}},
totals AS (
    SELECT pdate, voting_rule, domain, sum(CASE
        WHEN place > 1000 THEN 0
        WHEN voting_rule = 'plurality' THEN (place = 1)::INT * exact_weight
        WHEN voting_rule = 'approval' THEN exact_weight
        WHEN voting_rule = 'harmonic' THEN (1000000 // place) * exact_weight
        ELSE 1001 - place
    END) AS total
    FROM (
        SELECT *, unnest(['plurality', 'approval', 'harmonic', 'unweighted']) AS voting_rule
        FROM ballots
    )
    GROUP BY ALL
)
SELECT pdate, voting_rule, domain, total::DOUBLE AS score,
       row_number() OVER (PARTITION BY pdate, voting_rule ORDER BY total DESC, domain) AS rank,
       borda.rank AS borda_rank
FROM totals
JOIN {{borda_ranking}} AS borda USING (pdate, domain)
