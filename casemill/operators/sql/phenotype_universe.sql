SELECT * FROM with_universe_procedure
EXCEPT
SELECT phenotype_id, person_id FROM matching_events WHERE role = 'universe_excl'
