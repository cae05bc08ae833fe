SELECT list_name, pdate,
       translate(listed_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
       min(list_rank) AS rank
FROM peer_lists
WHERE listed_name IS NOT NULL AND list_rank >= 1
GROUP BY ALL
