SELECT * FROM control_candidates
EXCEPT
SELECT phenotype_id, person_id FROM matching_events WHERE role = 'ctrl_excl'
