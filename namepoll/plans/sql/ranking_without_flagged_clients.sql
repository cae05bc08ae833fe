WITH flagged AS (
    SELECT pdate, client_ip
    FROM (SELECT DISTINCT pdate FROM daily_access) AS days
    JOIN client_reviews ON reviewed_on <= pdate AND verdict IN ('automated', 'ordinary')
    GROUP BY pdate, client_ip
    HAVING last(verdict ORDER BY reviewed_on, review_id) = 'automated'
),
kept_access AS (SELECT * FROM daily_access ANTI JOIN flagged USING (pdate, client_ip)),
kept_slots AS (SELECT * FROM interval_access ANTI JOIN flagged USING (pdate, client_ip)),
recounted AS (
    WITH daily_access AS (SELECT * FROM kept_access), interval_access AS (SELECT * FROM kept_slots)
    SELECT * FROM {{daily_full_ranking}}
)
SELECT pdate, domain, original.rank AS old_rank, recounted.score, recounted.rank
FROM {{daily_full_ranking}} AS original
LEFT JOIN recounted USING (pdate, domain)
