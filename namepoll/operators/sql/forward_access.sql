SELECT * FROM {{counted_access}} WHERE NOT contains(domain, '.arpa')
