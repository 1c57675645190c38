-- The silver rows of all categories, with what tells their facts apart.
SELECT * EXCLUDE (fact) FROM production_candidates
UNION ALL SELECT * EXCLUDE (fact) FROM cleaning_candidates
UNION ALL SELECT * EXCLUDE (fact) FROM rinse_candidates
UNION ALL SELECT * EXCLUDE (fact) FROM alert_candidates
