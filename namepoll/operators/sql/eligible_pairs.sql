SELECT pdate, domain, ip, req, ad
FROM {{eligible_access}} AS requested
LEFT JOIN {{active_duration}} AS durations USING (pdate, domain, ip)
