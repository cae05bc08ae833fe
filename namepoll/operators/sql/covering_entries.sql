-- Needs ranking(domain).
WITH names AS (
    SELECT DISTINCT domain,
           translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM ranking
),
entries AS (
    SELECT with_subdomains, category,
           translate(listed_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS listed
    FROM domain_categories
    WHERE category IS NOT NULL
)
SELECT domain, listed, with_subdomains, category
FROM names
JOIN entries ON name = listed OR with_subdomains AND ends_with(name, '.' || listed)
