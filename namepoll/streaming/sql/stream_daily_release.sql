WITH on_time AS (SELECT * FROM dns_requests WHERE received_ts < ts::DATE + INTERVAL 26 HOURS)
SELECT * FROM (
    WITH dns_requests AS (SELECT * FROM on_time)
    SELECT * FROM {{ranking_from_request_log}}
)
