-- Needs names(name).
SELECT name,
       CASE WHEN len(labels) > suffix_labels AND NOT list_contains(labels, '')
            THEN array_to_string(labels[-suffix_labels - 1:], '.') END AS sld
FROM (
    SELECT name, string_split(name, '.') AS labels,
           coalesce(max(rule_labels) FILTER (suffix_rule LIKE '!%') - 1, max(rule_labels), 1)
               AS suffix_labels
    FROM names
    LEFT JOIN {{matching_rules}} AS matching USING (name)
    GROUP BY name
)
