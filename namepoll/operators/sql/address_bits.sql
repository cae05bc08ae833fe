-- Needs addresses(ip).
WITH parts AS (
    SELECT DISTINCT ip, string_split(ip, '.') AS octets, string_split(ip, '::') AS halves,
           CASE WHEN halves[1] <> '' THEN string_split(halves[1], ':') ELSE [] END AS head,
           CASE WHEN halves[2] <> '' THEN string_split(halves[2], ':') ELSE [] END AS tail
    FROM addresses
    WHERE ip IS NOT NULL
),
versions AS (
    SELECT *, CASE
        WHEN len(octets) = 4 AND list_bool_and(
            [try_cast(octet AS UTINYINT)::VARCHAR IS NOT DISTINCT FROM octet FOR octet IN octets]
        ) THEN 4
        WHEN len([part FOR part IN head || tail IF part NOT SIMILAR TO '[0-9a-fA-F]{1,4}']) = 0
            AND (len(halves) = 1 AND len(head) = 8 OR len(halves) = 2 AND len(head || tail) < 8)
        THEN 6
    END AS ip_version
    FROM parts
)
SELECT ip, ip_version, array_to_string(CASE ip_version
    WHEN 4 THEN [lpad(bin(octet::INT), 8, '0') FOR octet IN octets]
    WHEN 6 THEN [
        lpad(bin(('0x' || part)::INT), 16, '0')
        FOR part IN head || ['0' FOR gap IN range(8 - len(head || tail))] || tail
    ]
END, '') AS bits
FROM versions
