WITH durations AS (
    SELECT pdate, domain, ip, way, count(DISTINCT pnum * 10 // way) / (1440 // way) AS share
    FROM (SELECT *, unnest([10, 30, 60, 240]) AS way FROM {{counted_slots}})
    GROUP BY pdate, domain, ip, way
),
preferences AS (
    SELECT pdate, way, domain, ip, sqrt(share * nor_cnt) AS mean
    FROM {{client_preferences}} AS scored
    JOIN durations USING (pdate, domain, ip)
)
SELECT pdate, way AS slot_minutes, domain, score, rank FROM {{revoted_ranking}}
