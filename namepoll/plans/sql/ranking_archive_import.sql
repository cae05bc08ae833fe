SELECT pdate, domain, score, rank
FROM {{archive_lines}}
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY pdate, domain ORDER BY rank, score DESC) = 1
