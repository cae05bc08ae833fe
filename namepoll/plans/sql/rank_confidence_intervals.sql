WITH ballots AS {{exact_ballots}},
errors AS (
    SELECT pdate, domain,
           sqrt(sum(pow(greatest(1001 - place, 0) * exact_weight, 2))) AS score_error
    FROM ballots
    GROUP BY ALL
),
names AS (
    SELECT pdate, domain, ranking.score::DOUBLE AS points, score_error, rank,
           round(points * 1e6) AS level, round((points + 1.96 * score_error) * 1e6) AS upper_end,
           round((points - 1.96 * score_error) * 1e6) AS lower_end
    FROM {{borda_ranking}} AS ranking
    JOIN errors USING (pdate, domain)
)
SELECT own.pdate, own.domain, own.points AS score, own.score_error, own.rank,
       1 + count(*) FILTER (other.level > own.upper_end) AS best_rank,
       count(*) FILTER (other.level >= own.lower_end) AS worst_rank
FROM names AS own
JOIN names AS other ON own.pdate = other.pdate
GROUP BY own.pdate, own.domain, own.points, own.score_error, own.rank
