WITH pairs AS {{eligible_pairs}},
weights AS {{client_weights}}
SELECT * FROM {{ballot_places}}
