SELECT concept_id AS seed_id, domain_id, concept_id FROM concept_seeds
UNION
SELECT concept_id, s.domain_id, descendant_concept_id
FROM concept_seeds s JOIN standard_hierarchy h ON h.domain_id = s.domain_id AND ancestor_concept_id = concept_id
