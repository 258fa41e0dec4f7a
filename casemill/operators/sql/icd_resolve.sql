SELECT DISTINCT phenotype_id, role, icd_code, omop_concept_id AS concept_id
FROM listed_codes JOIN icd_crosswalk USING (icd_code)
