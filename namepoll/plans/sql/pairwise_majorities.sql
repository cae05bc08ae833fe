WITH ballots AS {{exact_ballots}},
candidates AS (SELECT pdate, domain, rank FROM {{borda_ranking}} WHERE rank <= 50),
backing AS (
    SELECT own.pdate, own.domain, own.rank, rival.domain AS rival,
           sum(if(against.place < vote.place, 0, vote.exact_weight)) AS total
    FROM candidates AS own
    JOIN candidates AS rival ON own.pdate = rival.pdate AND own.rank <> rival.rank
    JOIN ballots AS vote ON vote.pdate = own.pdate AND vote.domain = own.domain
    LEFT JOIN ballots AS against
        ON against.pdate = own.pdate AND against.ip = vote.ip AND against.domain = rival.domain
    GROUP BY ALL
)
SELECT better.pdate, better.domain AS higher, worse.domain AS lower,
       better.total::DOUBLE AS higher_support, worse.total::DOUBLE AS lower_support,
       worse.total > better.total AS upset
FROM backing AS better
JOIN backing AS worse
    ON better.pdate = worse.pdate AND better.rival = worse.domain AND better.domain = worse.rival
WHERE better.rank < worse.rank
