WITH entries AS (
    SELECT pdate, domain, ip, greatest(1001 - place, 0) AS points, exact_weight AS weight
    FROM {{exact_ballots}}
),
days AS (
    SELECT pdate, lag(pdate) OVER (ORDER BY pdate) AS prev_date
    FROM (SELECT DISTINCT pdate FROM entries)
    QUALIFY prev_date IS NOT NULL
),
later AS (SELECT * FROM days JOIN entries USING (pdate)),
earlier AS (SELECT days.*, domain, ip, points, weight FROM days JOIN entries ON entries.pdate = prev_date),
returners AS (SELECT pdate, ip FROM later INTERSECT SELECT pdate, ip FROM earlier),
parts AS (
    SELECT pdate, domain, prev_date,
           coalesce(later.points * later.weight, 0) - coalesce(earlier.points * earlier.weight, 0) AS change,
           (later.points - earlier.points) * earlier.weight AS moved,
           returners.ip IS NOT NULL AS voted_twice
    FROM later
    FULL JOIN earlier USING (pdate, prev_date, domain, ip)
    LEFT JOIN returners USING (pdate, ip)
)
SELECT pdate, domain, prev_date, sum(change)::DOUBLE AS score_change,
       sum(if(voted_twice, 0, change))::DOUBLE AS turnover_effect,
       sum(if(voted_twice AND moved IS NULL, change, 0))::DOUBLE AS choice_effect,
       coalesce(sum(moved), 0)::DOUBLE AS place_effect,
       coalesce(sum(change - moved), 0)::DOUBLE AS weight_effect
FROM parts
GROUP BY ALL
