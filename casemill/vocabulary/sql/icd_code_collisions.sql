SELECT
    icd_code, icd9_concepts, icd10_concepts,
    count(*) FILTER (routes = ['ICD9CM']) AS n_icd9_only,
    count(*) FILTER (routes = ['ICD10CM']) AS n_icd10_only,
    count(*) FILTER (len(routes) = 2) AS n_both
FROM (
    SELECT
        icd_code,
        list_sort(list(DISTINCT omop_concept_id) FILTER (icd_vocabulary = 'ICD9CM')) AS icd9_concepts,
        list_sort(list(DISTINCT omop_concept_id) FILTER (icd_vocabulary = 'ICD10CM')) AS icd10_concepts
    FROM icd_crosswalk
    GROUP BY ALL
)
LEFT JOIN (SELECT icd_code, person_id, list(DISTINCT icd_vocabulary) AS routes FROM code_events GROUP BY ALL)
    USING (icd_code)
WHERE icd_code IS NOT NULL AND icd9_concepts <> icd10_concepts
GROUP BY ALL
