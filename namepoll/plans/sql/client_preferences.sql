WITH pairs AS {{eligible_pairs}}
SELECT * FROM {{scored_pairs}}
