-- Every standard concept with itself and with each concept listed under it.
SELECT concept_id AS ancestor_id, domain_id, concept_id FROM standard_concepts
UNION
SELECT ancestor_concept_id, domain_id, descendant_concept_id FROM standard_hierarchy
