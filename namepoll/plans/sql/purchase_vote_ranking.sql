WITH purchases AS (
    SELECT 0 AS pdate, l_partkey AS domain, c_nationkey AS ip, p_brand,
           floor(l_quantity)::BIGINT AS quantity, dayofyear(l_shipdate) % 144 AS pnum
    FROM (SELECT * FROM lineitem WHERE l_quantity BETWEEN 1 AND 1e9)
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN part ON l_partkey = p_partkey
    WHERE c_nationkey IS NOT NULL AND l_shipdate IS NOT NULL
),
pairs AS (
    SELECT pdate, domain, ip, sum(quantity) AS req, count(DISTINCT pnum) AS ad
    FROM purchases
    GROUP BY pdate, domain, ip
    WINDOW whole_part AS (PARTITION BY domain)
    QUALIFY sum(req) OVER whole_part >= 15 AND count(*) OVER whole_part >= 15
),
weights AS (
    SELECT pdate, ip, sqrt(brands / max(brands) OVER () * (volume / max(volume) OVER ())) AS weight
    FROM (
        SELECT pdate, ip, ln(1 + sum(quantity)) AS volume, ln(1 + count(DISTINCT p_brand)) AS brands
        FROM purchases
        GROUP BY ALL
    )
    QUALIFY brands > 0
),
ballots AS {{ballot_places}}
SELECT domain AS partkey, score::DOUBLE AS score, rank FROM {{borda_ranking}}
