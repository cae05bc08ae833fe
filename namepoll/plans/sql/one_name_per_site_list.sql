WITH ranking AS {{daily_full_ranking}},
spellings AS (SELECT * FROM {{cleaned_access_names}} WHERE fqdn IN (SELECT domain FROM ranking)),
names AS (SELECT DISTINCT name FROM spellings),
sites AS (
    SELECT pdate, arg_min(domain, rank) AS domain, coalesce(sld, name) AS site,
           count(*) AS name_cnt, max(score) AS score, min(rank) AS full_rank
    FROM ranking
    JOIN spellings ON domain = fqdn
    JOIN {{derived_slds}} AS derived USING (name)
    GROUP BY pdate, site
)
SELECT *, row_number() OVER (PARTITION BY pdate ORDER BY full_rank) AS rank
FROM sites
QUALIFY rank <= 1000000
