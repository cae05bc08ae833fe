WITH sampled_access AS (SELECT * FROM daily_access WHERE md5(client_ip)[1] IN ('0', '1')),
sampled_slots AS (SELECT * FROM interval_access WHERE md5(client_ip)[1] IN ('0', '1'))
SELECT * FROM (
    WITH daily_access AS (SELECT * FROM sampled_access),
    interval_access AS (SELECT * FROM sampled_slots)
    SELECT * FROM {{daily_full_ranking}}
)
