-- The eligible people's diagnoses beside each ICD code that reaches them.
SELECT icd_code, icd_vocabulary, person_id, ancestry, dob, event_date
FROM (SELECT DISTINCT icd_code, icd_vocabulary, omop_concept_id AS ancestor_id FROM icd_crosswalk)
JOIN rollup_pairs USING (ancestor_id)
JOIN eligible_events USING (domain_id, concept_id)
