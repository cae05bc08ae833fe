WITH grid AS (
    SELECT pdate, unnest(range(144))::INT AS pnum FROM (SELECT DISTINCT pdate FROM interval_access)
),
counts AS (
    SELECT pdate, pnum, count(ip) AS pair_cnt, count(DISTINCT ip) AS client_cnt
    FROM grid
    LEFT JOIN (SELECT DISTINCT * FROM {{counted_slots}}) AS slots USING (pdate, pnum)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN pair_cnt = 0 THEN 'missing' WHEN pair_cnt < usual_pairs / 4 THEN 'thin' ELSE 'ok'
END AS status
FROM (SELECT *, median(pair_cnt) OVER (PARTITION BY pnum) AS usual_pairs FROM counts)
