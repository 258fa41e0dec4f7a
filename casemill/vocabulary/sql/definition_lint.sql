SELECT * FROM (
    SELECT
        phenotype_id, role || if(l.domain_id = 'Condition', '_cond', '_proc') AS field_name,
        l.concept_id::VARCHAR AS item,
        CASE
            WHEN c.concept_id IS NULL THEN 'unknown_concept'
            WHEN standard_concept IS DISTINCT FROM 'S' THEN 'not_standard'
            WHEN c.domain_id IS DISTINCT FROM l.domain_id THEN 'wrong_domain'
            WHEN EXISTS (
                FROM listed_ids o JOIN standard_hierarchy h ON ancestor_concept_id = o.concept_id
                WHERE o.phenotype_id = l.phenotype_id AND o.role = l.role AND o.domain_id = l.domain_id
                    AND o.concept_id <> l.concept_id AND descendant_concept_id = l.concept_id
            ) THEN 'redundant'
        END AS finding
    FROM listed_ids l LEFT JOIN concept c ON c.concept_id = l.concept_id
    UNION ALL
    SELECT
        phenotype_id, role || '_cond_icd', icd_code,
        CASE count(DISTINCT icd_vocabulary) WHEN 0 THEN 'unmapped_code' WHEN 2 THEN 'ambiguous_code' END
    FROM listed_codes LEFT JOIN icd_crosswalk USING (icd_code)
    GROUP BY ALL
)
WHERE finding IS NOT NULL
