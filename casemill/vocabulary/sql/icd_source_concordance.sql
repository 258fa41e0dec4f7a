WITH mapped AS (
    SELECT DISTINCT phenotype_id, person_id, true AS is_mapped
    FROM listed_codes JOIN code_events USING (icd_code)
    WHERE role = 'case'
), recorded AS (
    SELECT DISTINCT phenotype_id, person_id, true AS is_recorded
    FROM listed_codes
    JOIN concept ON concept_code = icd_code AND vocabulary_id IN ('ICD9CM', 'ICD10CM')
    JOIN condition_occurrence ON condition_source_concept_id = concept_id
    JOIN base_universe USING (person_id)
    WHERE role = 'case' AND condition_start_date IS NOT NULL
)
SELECT
    phenotype_id, count(*) FILTER (is_mapped AND is_recorded) AS n_both,
    count(is_mapped) - n_both AS n_mapped_only, count(is_recorded) - n_both AS n_recorded_only
FROM (SELECT DISTINCT phenotype_id FROM listed_codes WHERE role = 'case')
LEFT JOIN (FROM mapped FULL JOIN recorded USING (phenotype_id, person_id)) USING (phenotype_id)
GROUP BY phenotype_id
