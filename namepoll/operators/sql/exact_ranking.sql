WITH ballots AS {{exact_ballots}}
SELECT * FROM {{borda_ranking}}
