SELECT pdate, domain,
       (row_number() OVER (PARTITION BY pdate, domain ORDER BY votes.contribution DESC, ip))::INT
           AS contributor_rank,
       ip, place AS "index", votes.contribution::DOUBLE AS contribution,
       votes.contribution::DOUBLE
           / (sum(votes.contribution) OVER (PARTITION BY pdate, domain))::DOUBLE AS score_share
FROM {{contributions}} AS votes
QUALIFY contributor_rank <= 3
