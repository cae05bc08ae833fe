-- For sound inputs, of which no day is held back.
WITH held_back AS (SELECT pdate FROM daily_trends WHERE false)
SELECT * FROM {{published_series}}
