WITH counted AS (SELECT * FROM {{counted_access}} WHERE NOT contains(sld, '.arpa')),
requests AS (
    SELECT pdate, sld, ip, sum(req) AS total
    FROM counted
    GROUP BY pdate, sld, ip
    WINDOW whole_sld AS (PARTITION BY pdate, sld)
    QUALIFY sum(total) OVER whole_sld >= 15 AND count(*) OVER whole_sld >= 15
),
durations AS (
    SELECT pdate, sld, ip, count(DISTINCT pnum) AS ad
    FROM counted
    JOIN {{counted_slots}} AS slots USING (pdate, domain, ip)
    GROUP BY ALL
),
pairs AS (
    SELECT pdate, sld AS domain, ip, total AS req, ad
    FROM requests
    LEFT JOIN durations USING (pdate, sld, ip)
),
weights AS {{client_weights}},
ballots AS {{ballot_places}}
SELECT pdate, domain AS sld, score::DOUBLE AS score, rank FROM {{borda_ranking}}
