SELECT unnest([10, 100, 1000, 10000, 100000, 1000000]) AS depth
