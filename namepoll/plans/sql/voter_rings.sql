WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY pdate, ip) AS size
    FROM (SELECT DISTINCT pdate, ip, domain FROM {{forward_access}})
    QUALIFY size >= 8
),
links AS (
    SELECT pdate, a.ip, b.ip AS other
    FROM members AS a
    JOIN members AS b USING (pdate, domain)
    GROUP BY pdate, a.ip, b.ip, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.pdate, reached.ip, links.other
    FROM reached
    JOIN links ON links.pdate = reached.pdate AND links.ip = reached.other
)
SELECT pdate, ip, min(other) AS ring, count(*) AS ring_size
FROM reached
GROUP BY pdate, ip
HAVING ring_size >= 5
