WITH listed AS (
    SELECT domain, rank, serial - row_number() OVER by_day AS run,
           if(lag(serial) OVER by_day = serial - 1, abs(rank - lag(rank) OVER by_day), NULL) AS step
    FROM {{ranking_archive_import}} AS lists
    JOIN {{release_days}} AS days USING (pdate)
    WINDOW by_day AS (PARTITION BY domain ORDER BY pdate)
)
SELECT domain, count(*)::INT AS days_listed, median(rank) AS median_rank,
       stddev_pop(rank) AS rank_stddev, avg(step) AS mean_move, max(streak)::INT AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY domain, run) AS streak FROM listed)
GROUP BY domain
