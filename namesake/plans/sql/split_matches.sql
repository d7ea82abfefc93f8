SELECT *, if(match_confidence >= 70, 'passed', 'failed') AS outcome FROM match_candidates
