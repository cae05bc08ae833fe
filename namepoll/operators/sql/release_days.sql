SELECT pdate, row_number() OVER by_day AS serial, lag(pdate) OVER by_day AS prev_date,
       lead(pdate) OVER by_day AS next_date
FROM (SELECT DISTINCT pdate FROM {{ranking_archive_import}})
WINDOW by_day AS (ORDER BY pdate)
