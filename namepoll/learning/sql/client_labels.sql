WITH verdicts AS (
    SELECT client_ip AS ip, verdict = 'automated' AS label
    FROM client_reviews
    WHERE verdict IN ('automated', 'ordinary')
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY reviewed_on DESC, review_id DESC) = 1
)
SELECT ip, label,
       CASE WHEN label IS NULL THEN 'unlabelled' WHEN md5(ip) < '4' THEN 'test' ELSE 'train' END
           AS split
FROM (SELECT DISTINCT client_ip AS ip FROM daily_access WHERE client_ip IS NOT NULL) AS clients
LEFT JOIN verdicts USING (ip)
