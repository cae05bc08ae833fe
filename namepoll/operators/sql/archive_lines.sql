SELECT pdate, fields[1] AS domain, try_cast(fields[2] AS DOUBLE) AS score,
       try_cast(fields[3] AS BIGINT) AS rank,
       coalesce(
           len(fields) = 3 AND domain <> ''
           AND fields[2] SIMILAR TO '[0-9]+(\.[0-9]+)?(E-?[0-9]+)?' AND isfinite(score)
           AND fields[3] SIMILAR TO '[0-9]{1,18}' AND rank >= 1,
           false
       ) AS is_valid
FROM (
    SELECT pdate, string_split(regexp_replace(raw_line, '\r$', ''), chr(9)) AS fields
    FROM ranking_archive
)
