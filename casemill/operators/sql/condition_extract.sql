SELECT person_id, condition_concept_id, condition_start_date
FROM condition_occurrence
JOIN standard_concepts ON concept_id = condition_concept_id AND domain_id = 'Condition'
