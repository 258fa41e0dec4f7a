WITH RECURSIVE links AS (
    SELECT DISTINCT icd_concept_id, omop_concept_id FROM icd_crosswalk
), lowest (icd_concept_id, family_id) USING KEY (icd_concept_id) AS (
    SELECT DISTINCT icd_concept_id, icd_concept_id FROM links
    UNION ALL
    SELECT icd_concept_id, min(offered)
    FROM (SELECT omop_concept_id, min(family_id) AS offered FROM lowest JOIN links USING (icd_concept_id) GROUP BY ALL)
    JOIN links USING (omop_concept_id)
    JOIN recurring.lowest USING (icd_concept_id)
    WHERE offered < family_id
    GROUP BY ALL
)
SELECT DISTINCT
    icd_concept_id, icd_code, icd_vocabulary, family_id,
    count(DISTINCT icd_concept_id) OVER (PARTITION BY family_id) AS n_codes,
    count(DISTINCT omop_concept_id) OVER (PARTITION BY family_id) AS n_targets
FROM icd_crosswalk JOIN lowest USING (icd_concept_id)
