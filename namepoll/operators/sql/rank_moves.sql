WITH listed AS (
    SELECT * FROM {{ranking_archive_import}} AS lists JOIN {{release_days}} AS days USING (pdate)
)
SELECT pdate, domain, old_rank, new_rank
FROM (SELECT pdate, domain, rank AS new_rank FROM listed WHERE prev_date IS NOT NULL) AS later
FULL JOIN (
    SELECT next_date AS pdate, domain, rank AS old_rank FROM listed WHERE next_date IS NOT NULL
) AS earlier USING (pdate, domain)
