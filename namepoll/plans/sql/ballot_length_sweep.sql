WITH totals AS (
    SELECT pdate, ballot_length, domain,
           sum(greatest(ballot_length + 1 - place, 0) * exact_weight) AS total
    FROM (SELECT *, unnest([10, 100, 1000, 10000]) AS ballot_length FROM {{exact_ballots}})
    GROUP BY ALL
)
SELECT pdate, ballot_length, domain, total::DOUBLE AS score,
       row_number() OVER (PARTITION BY pdate, ballot_length ORDER BY total DESC, domain) AS rank
FROM totals
