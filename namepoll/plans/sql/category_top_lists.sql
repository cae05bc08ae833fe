WITH ranking AS {{daily_full_ranking}},
categories AS (
    SELECT DISTINCT ON (domain) domain, category
    FROM {{covering_entries}}
    ORDER BY length(listed) DESC, with_subdomains, category
)
SELECT pdate, category, domain, score, rank,
       (row_number() OVER (PARTITION BY pdate, category ORDER BY rank))::INT AS category_rank
FROM ranking
JOIN categories USING (domain)
QUALIFY category_rank <= 100
