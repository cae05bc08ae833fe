SELECT * FROM {{cleaned_requests}}
WHERE ts IS NOT NULL AND client_ip IS NOT NULL AND rtype IS NOT NULL AND fqdn <> ''
