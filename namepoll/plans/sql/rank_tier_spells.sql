WITH tiers AS (SELECT ('1' || repeat('0', unnest(range(1, 19))))::BIGINT AS tier),
listed AS (
    SELECT *, (SELECT min(tier) FROM tiers WHERE tier >= rank) AS tier
    FROM {{ranking_archive_import}} AS lists
    JOIN {{release_days}} AS days USING (pdate)
)
SELECT domain, min(pdate) AS valid_from, last(next_date ORDER BY pdate) AS valid_to, tier,
       count(*)::INT AS release_cnt
FROM (
    SELECT *, serial - row_number() OVER (PARTITION BY domain, tier ORDER BY pdate) AS run
    FROM listed
)
GROUP BY domain, tier, run
