SELECT concept_id, domain_id, vocabulary_id, concept_code, concept_name
FROM concept
WHERE standard_concept = 'S' AND domain_id IN ('Condition', 'Procedure')
