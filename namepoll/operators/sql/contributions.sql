SELECT pdate, domain, ip, place, (1001 - place) * exact_weight AS contribution
FROM {{exact_ballots}}
WHERE place <= 1000
