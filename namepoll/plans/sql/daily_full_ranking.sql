SELECT pdate, domain, score::DOUBLE AS score, rank FROM {{exact_ranking}}
