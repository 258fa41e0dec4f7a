SELECT * FROM with_universe_condition
WHERE phenotype_id NOT IN (SELECT phenotype_id FROM concept_seeds WHERE role = 'universe' AND domain_id = 'Procedure')
UNION (
    SELECT * FROM with_universe_condition
    INTERSECT
    SELECT phenotype_id, person_id FROM matching_events WHERE role = 'universe' AND domain_id = 'Procedure'
)
