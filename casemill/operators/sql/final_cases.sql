SELECT * FROM candidates_within_age
EXCEPT
SELECT phenotype_id, person_id FROM matching_events WHERE role = 'case_excl'
