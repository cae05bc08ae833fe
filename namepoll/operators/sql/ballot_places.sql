-- Needs pairs(pdate, domain, ip, req, ad) and weights(pdate, ip, weight).
SELECT pdate, domain, ip, mean, weight, round(weight, 12)::DECIMAL(20, 12) AS exact_weight,
       (row_number() OVER (PARTITION BY pdate, ip ORDER BY round(mean, 12) DESC, domain))::INT
           AS place
FROM {{scored_pairs}} AS scored
JOIN weights USING (pdate, ip)
