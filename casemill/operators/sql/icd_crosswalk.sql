SELECT
    c.concept_id AS icd_concept_id, c.concept_code AS icd_code,
    c.concept_name AS icd_name, c.vocabulary_id AS icd_vocabulary,
    t.concept_id AS omop_concept_id, t.vocabulary_id AS source_vocabulary,
    t.concept_code AS source_code, t.concept_name AS source_name
FROM concept_relationship
JOIN concept c ON c.concept_id = concept_id_1 AND c.vocabulary_id IN ('ICD9CM', 'ICD10CM')
JOIN standard_concepts t ON t.concept_id = concept_id_2 AND t.domain_id = 'Condition'
WHERE relationship_id = 'Maps to'
