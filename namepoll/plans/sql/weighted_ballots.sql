SELECT pdate, domain, ip, mean, place AS "index", weight,
       greatest(1001 - place, 0) * weight AS borda
FROM {{exact_ballots}}
