SELECT pdate, translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
       min(rank) AS rank
FROM {{exact_ranking}}
GROUP BY ALL
