WITH lists AS (
    SELECT pdate AS list_date, min(rank) AS rank,
           translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fqdn
    FROM {{ranking_archive_import}}
    GROUP BY ALL
),
requests AS (
    SELECT *, (SELECT max(list_date) FROM lists WHERE list_date < pdate) AS list_date
    FROM {{forward_requests}}
)
SELECT pdate, hour(ts)::INT AS hour_of_day, list_date, count(*) AS request_cnt,
       count(*) FILTER (rank <= 1000000) AS listed_cnt, count(*) FILTER (rank <= 100) AS top_100_cnt
FROM requests
LEFT JOIN lists USING (list_date, fqdn)
GROUP BY ALL
