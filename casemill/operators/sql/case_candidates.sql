SELECT * FROM phenotype_universe
INTERSECT
SELECT phenotype_id, person_id FROM matching_events WHERE role = 'case'
