SELECT * FROM eligible_pairs
WHERE phenotype_id NOT IN (SELECT phenotype_id FROM concept_seeds WHERE role = 'universe' AND domain_id = 'Condition')
UNION (
    SELECT * FROM eligible_pairs
    INTERSECT
    SELECT phenotype_id, person_id FROM matching_events WHERE role = 'universe' AND domain_id = 'Condition'
)
