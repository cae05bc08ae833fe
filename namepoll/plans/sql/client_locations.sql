WITH blocks AS (
    SELECT *, split_part(ip_prefix, '/', 1) AS ip,
           try_cast(split_part(ip_prefix, '/', 2) AS INT) AS width
    FROM ip_blocks
    WHERE ip_prefix SIMILAR TO '[^/]+/[0-9]+'
),
addresses AS (SELECT client_ip AS ip FROM daily_access UNION SELECT ip FROM blocks),
parsed AS {{address_bits}},
networks AS (
    SELECT ip_prefix, area, carrier, ip_version, width, left(bits, width) AS network
    FROM blocks
    JOIN parsed USING (ip)
    WHERE width <= length(bits)
)
SELECT ip, parsed.ip_version, ip_prefix, area, carrier
FROM parsed
LEFT JOIN networks ON parsed.ip_version = networks.ip_version AND starts_with(bits, network)
WHERE ip IN (SELECT client_ip FROM daily_access)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY width DESC, ip_prefix) = 1
