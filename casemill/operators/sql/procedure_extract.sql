SELECT person_id, procedure_concept_id, procedure_date
FROM procedure_occurrence
JOIN standard_concepts ON concept_id = procedure_concept_id AND domain_id = 'Procedure'
