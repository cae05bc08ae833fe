-- Needs preferences(pdate, way, domain, ip, mean).
WITH ballots AS (
    SELECT pdate, way, domain, round(weight, 12)::DECIMAL(20, 12) AS exact_weight,
           row_number() OVER (PARTITION BY pdate, way, ip ORDER BY round(mean, 12) DESC, domain)
               AS place
    FROM preferences
    JOIN {{client_weights}} AS weights USING (pdate, ip)
),
totals AS (
    SELECT pdate, way, domain, sum(greatest(1001 - place, 0)::INT * exact_weight) AS total
    FROM ballots
    GROUP BY ALL
)
SELECT pdate, way, domain, total::DOUBLE AS score,
       row_number() OVER (PARTITION BY pdate, way ORDER BY total DESC, domain) AS rank
FROM totals
