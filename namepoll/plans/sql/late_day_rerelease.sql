WITH late AS (SELECT * FROM {{access_rollup}} WHERE pdate IN (SELECT pdate FROM daily_access)),
all_access AS (SELECT * FROM daily_access UNION ALL BY NAME SELECT * FROM late),
all_slots AS (SELECT * FROM interval_access UNION ALL BY NAME SELECT * FROM {{interval_slots}}),
recounted AS (
    WITH daily_access AS (SELECT * FROM all_access), interval_access AS (SELECT * FROM all_slots)
    SELECT * FROM {{daily_full_ranking}}
)
SELECT recounted.*, original.rank AS old_rank
FROM recounted
LEFT JOIN {{daily_full_ranking}} AS original USING (pdate, domain)
WHERE pdate IN (SELECT pdate FROM late)
