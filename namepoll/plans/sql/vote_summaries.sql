SELECT pdate, count(DISTINCT ip) AS voter_cnt, count(*) AS place_cnt,
       count(*) FILTER (place > 1000) AS unscored_places, max(place)::BIGINT AS longest_ballot
FROM {{exact_ballots}}
GROUP BY pdate
