-- The forged clients really vote here. Each trial of each day is numbered as a day of its own, and
-- the target is called '.arpa', as no real candidate can be.
WITH trials AS MATERIALIZED (
    SELECT row_number() OVER () AS trial, *
    FROM (SELECT DISTINCT pdate FROM {{exact_ranking}}),
         (VALUES (15), (150)) AS a(attackers),
         (VALUES (10), (1000000)) AS r(requests),
         (VALUES (0), (1000)) AS c(cover_names)
),
forged AS (SELECT *, 'forged client ' || unnest(range(attackers)) AS ip FROM trials),
pairs AS (
    SELECT trial AS pdate, domain, ip, req, ad FROM {{eligible_pairs}} JOIN trials USING (pdate)
    UNION ALL SELECT trial, '.arpa', ip, requests, 10 FROM forged
),
totals AS (
    SELECT trial AS pdate, ip, sum_cnt, sld_cnt
    FROM {{client_request_stats}} AS volumes
    FULL JOIN {{client_sld_diversity}} AS diversity USING (pdate, ip)
    JOIN trials USING (pdate)
    UNION ALL SELECT trial, ip, requests + cover_names, 1 + cover_names FROM forged
),
weights AS (
    SELECT pdate, ip, sqrt(
        (ln(1 + sld_cnt) / ln(1 + max(sld_cnt) OVER (PARTITION BY pdate)))
        * (ln(1 + sum_cnt) / ln(1 + max(sum_cnt) OVER (PARTITION BY pdate)))
    ) AS weight
    FROM totals
    QUALIFY weight IS NOT NULL
),
ballots AS {{ballot_places}},
volumes AS (SELECT pdate, domain, sum(req) AS request_cnt, count(*) AS client_cnt FROM pairs GROUP BY ALL),
outcomes AS (
    SELECT pdate AS trial, score::DOUBLE AS score,
           count(*) OVER (PARTITION BY pdate ORDER BY ranking.score DESC) AS rank,
           count(*) OVER (PARTITION BY pdate ORDER BY request_cnt DESC) AS request_rank,
           count(*) OVER (PARTITION BY pdate ORDER BY client_cnt DESC) AS client_rank
    FROM {{borda_ranking}} AS ranking JOIN volumes USING (pdate, domain)
    QUALIFY domain = '.arpa'
)
SELECT trials.pdate, attackers, requests, cover_names, weight AS attacker_weight, score, rank,
       request_rank, client_rank
FROM outcomes JOIN trials USING (trial) JOIN weights ON weights.pdate = trial
WHERE ip = 'forged client 0'
