SELECT domain, (count(*) FILTER (NOT at_weekend))::INT AS weekday_cnt,
       (count(*) FILTER (at_weekend))::INT AS weekend_cnt,
       exp(avg(ln(rank)) FILTER (NOT at_weekend)) AS weekday_rank,
       exp(avg(ln(rank)) FILTER (at_weekend)) AS weekend_rank,
       weekday_rank / weekend_rank AS weekend_gain
FROM (SELECT *, isodow(pdate) >= 6 AS at_weekend FROM {{ranking_archive_import}})
GROUP BY domain
HAVING weekday_cnt > 0 AND weekend_cnt > 0
