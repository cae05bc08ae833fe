SELECT domain, score, rank
FROM {{daily_full_ranking}}
WHERE pdate = (SELECT max(pdate) FROM daily_trends) AND rank <= 1000000
