-- Needs pairs(pdate, domain, ip, req, ad).
SELECT *, sqrt(nor_ad * nor_cnt) AS mean
FROM (
    SELECT pdate, domain, ip, req, ad::DOUBLE / 144 AS nor_ad,
           ln(1 + req::DOUBLE) / ln(1 + (max(req) OVER (PARTITION BY pdate))::DOUBLE) AS nor_cnt
    FROM pairs
)
WHERE nor_ad > 0
