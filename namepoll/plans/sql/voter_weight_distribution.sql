SELECT pdate, ceil(10 * place / clients)::INT AS decile, count(*) AS client_cnt,
       min(weight) AS min_weight, max(weight) AS max_weight,
       sum(weight / all_weight) AS weight_share, sum(sum_cnt / all_requests) AS request_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY pdate ORDER BY round(weight, 12), ip) AS place,
           count(*) OVER whole_day AS clients, sum(weight) OVER whole_day AS all_weight,
           sum(sum_cnt) OVER whole_day AS all_requests
    FROM {{client_weights}}
    WINDOW whole_day AS (PARTITION BY pdate)
)
GROUP BY pdate, decile
