WITH names AS {{cleaned_access_names}}
SELECT fqdn, derived.sld AS derived_sld,
       count(delivered.sld) FILTER (
           translate(delivered.sld, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           IS DISTINCT FROM derived.sld
       ) AS wrong_rows,
       count(derived.sld) FILTER (delivered.sld IS NULL) AS missing_rows
FROM daily_access AS delivered
JOIN names USING (fqdn)
JOIN {{derived_slds}} AS derived USING (name)
GROUP BY fqdn, derived.sld
HAVING wrong_rows + missing_rows > 0
