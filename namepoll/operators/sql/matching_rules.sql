-- Needs names(name).
SELECT name, suffix_rule, len(wanted) AS rule_labels
FROM (SELECT DISTINCT name, string_split(name, '.') AS labels FROM names)
JOIN (
    SELECT suffix_rule, string_split(regexp_replace(suffix_rule, '^!', ''), '.') AS wanted
    FROM suffix_rules
) ON len(wanted) <= len(labels)
WHERE list_bool_and([wanted[-back] IN ('*', labels[-back]) FOR back IN range(1, len(wanted) + 1)])
