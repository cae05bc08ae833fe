WITH names AS (
    SELECT DISTINCT domain,
           translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM {{eligible_domains}}
),
verdicts AS (
    SELECT translate(listed_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS lowered,
           bool_or(category IN ('cdn', 'api')) AS label
    FROM domain_categories
    WHERE NOT with_subdomains AND category IS NOT NULL
    GROUP BY lowered
)
SELECT domain, label,
       CASE WHEN label IS NULL THEN 'unlabelled' WHEN md5(domain) < '4' THEN 'test' ELSE 'train' END
           AS split
FROM names
LEFT JOIN verdicts USING (lowered)
