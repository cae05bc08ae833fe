SELECT *, CASE
    WHEN old_rank IS NULL THEN 'entered'
    WHEN new_rank IS NULL THEN 'left'
    WHEN new_rank < old_rank THEN 'up'
    ELSE 'down'
END AS movement
FROM {{rank_moves}}
WHERE old_rank IS DISTINCT FROM new_rank
