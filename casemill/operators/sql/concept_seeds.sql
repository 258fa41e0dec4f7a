SELECT
    phenotype_id, role, domain_id, concept_id,
    coalesce(listed, false) AS is_listed, coalesce(mapped, false) AS is_from_icd
FROM (SELECT *, true AS listed FROM listed_ids)
FULL JOIN (SELECT DISTINCT phenotype_id, role, 'Condition' AS domain_id, concept_id, true AS mapped FROM icd_resolve)
    USING (phenotype_id, role, domain_id, concept_id)
