SELECT request_id, qname, CASE
    WHEN ts IS NULL THEN 'no_time'
    WHEN client_ip IS NULL THEN 'no_client'
    WHEN rtype IS NULL THEN 'no_rtype'
    WHEN coalesce(fqdn, '') = '' THEN 'no_name'
    WHEN length(fqdn) > 253 THEN 'name_too_long'
    WHEN NOT list_bool_and([part SIMILAR TO '[a-z0-9_-]{1,63}' FOR part IN string_split(fqdn, '.')])
        THEN 'bad_label'
    WHEN ts > received_ts THEN 'clock_ahead'
END AS reason
FROM {{cleaned_requests}}
WHERE reason IS NOT NULL
