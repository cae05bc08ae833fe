-- Needs ballots(pdate, domain, place, exact_weight).
SELECT *, row_number() OVER (PARTITION BY pdate ORDER BY score DESC, domain) AS rank
FROM (
    SELECT pdate, domain, sum(greatest(1001 - place, 0) * exact_weight) AS score
    FROM ballots
    GROUP BY pdate, domain
)
