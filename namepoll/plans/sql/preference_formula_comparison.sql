WITH preferences AS (
    SELECT pdate, domain, ip, unnest(['volume', 'duration', 'arithmetic', 'geometric']) AS way,
           unnest([nor_cnt, nor_ad, (nor_cnt + nor_ad) / 2, sqrt(nor_ad * nor_cnt)]) AS mean
    FROM {{client_preferences}}
)
SELECT pdate, way AS formula, domain, score, rank FROM {{revoted_ranking}}
