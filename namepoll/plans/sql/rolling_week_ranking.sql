WITH ranking AS {{exact_ranking}},
totals AS (
    SELECT days.pdate, domain, sum(score) AS total, count(*)::INT AS days_ranked
    FROM (SELECT DISTINCT pdate FROM ranking) AS days
    JOIN ranking ON ranking.pdate BETWEEN days.pdate - 6 AND days.pdate
    GROUP BY ALL
)
SELECT pdate, domain, total::DOUBLE AS score, days_ranked,
       row_number() OVER (PARTITION BY pdate ORDER BY total DESC, domain) AS rank
FROM totals
