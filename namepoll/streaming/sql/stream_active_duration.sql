WITH runs AS (
    SELECT *, pnum - row_number() OVER (PARTITION BY pdate, domain, ip ORDER BY pnum) AS run
    FROM (SELECT DISTINCT * FROM {{counted_slots}})
)
SELECT pdate, domain, ip, count(*)::INT AS ad, min(pnum) AS first_pnum, max(pnum) AS last_pnum,
       max(run_length)::INT AS longest_run
FROM (SELECT *, count(*) OVER (PARTITION BY pdate, domain, ip, run) AS run_length FROM runs)
GROUP BY ALL
