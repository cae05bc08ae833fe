WITH totals AS (
    SELECT pdate, coalesce(area, 'unknown') AS area, domain, count(*) AS voter_cnt,
           sum(greatest(1001 - place, 0) * exact_weight) AS total
    FROM {{exact_ballots}} AS ballots
    JOIN {{client_locations}} AS locations USING (ip)
    GROUP BY ALL
)
SELECT pdate, area, domain, voter_cnt, total::DOUBLE AS score,
       row_number() OVER (PARTITION BY pdate, area ORDER BY total DESC, domain) AS rank
FROM totals
