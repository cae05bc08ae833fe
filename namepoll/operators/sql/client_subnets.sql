WITH addresses AS (
    SELECT client_ip AS ip FROM daily_access UNION SELECT client_ip FROM interval_access
)
SELECT ip, CASE ip_version WHEN 4 THEN bits[:24] WHEN 6 THEN bits[:48] ELSE '?' || ip END AS subnet
FROM {{address_bits}}
