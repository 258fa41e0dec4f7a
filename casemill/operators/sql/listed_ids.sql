SELECT * FROM (
    SELECT phenotype_id, role, 'Condition' AS domain_id, unnest(cond) AS concept_id FROM role_lists
    UNION
    SELECT phenotype_id, role, 'Procedure', unnest(proc) FROM role_lists
)
WHERE concept_id IS NOT NULL
