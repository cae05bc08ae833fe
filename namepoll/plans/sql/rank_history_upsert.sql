SELECT domain, min(pdate) AS first_date, max(pdate) AS last_date, count(*)::INT AS days_listed,
       arg_max(rank, pdate) AS last_rank, arg_max(score, pdate) AS last_score,
       min(rank) AS best_rank, first(pdate ORDER BY rank, pdate) AS best_date
FROM {{ranking_archive_import}}
GROUP BY domain
