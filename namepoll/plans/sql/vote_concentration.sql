WITH votes AS (
    SELECT *, sum(contribution) OVER (PARTITION BY pdate, domain) AS score,
           sum(contribution) OVER (PARTITION BY pdate, domain ORDER BY contribution DESC, ip)
               AS so_far
    FROM {{contributions}} AS contributions
    JOIN {{client_subnets}} AS subnets USING (ip)
),
shares AS (
    SELECT pdate, domain, subnet, count(*) AS voters, count(*) FILTER (2 * so_far < score) AS short,
           sum(contribution)::DOUBLE / max(score)::DOUBLE AS share
    FROM votes
    GROUP BY pdate, domain, subnet
)
SELECT pdate, domain, sum(voters)::BIGINT AS voter_cnt, count(*) AS subnet_cnt,
       max(share) AS top_subnet_share, sum(share * share) AS concentration,
       sum(short)::BIGINT + 1 AS voters_for_half
FROM shares
GROUP BY pdate, domain
