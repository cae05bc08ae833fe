WITH segments AS (
    SELECT pdate, depth, (old_rank <= depth) IS TRUE AS was_in, (new_rank <= depth) IS TRUE AS is_in
    FROM {{rank_moves}}, {{list_depths}}
)
SELECT pdate, depth, prev_date, count(*) FILTER (was_in AND is_in) AS kept_cnt,
       count(*) FILTER (is_in AND NOT was_in) AS entered_cnt,
       count(*) FILTER (was_in AND NOT is_in) AS left_cnt,
       kept_cnt / nullif(kept_cnt + entered_cnt + left_cnt, 0) AS jaccard
FROM segments
JOIN {{release_days}} AS days USING (pdate)
GROUP BY pdate, depth, prev_date
