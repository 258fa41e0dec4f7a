SELECT
    table_name, count(is_row) AS n_before, count(is_row) - count(change_type) AS n_after,
    count(DISTINCT person_id) FILTER (change_type IS NOT NULL) AS n_people_removed
FROM (SELECT unnest(['demographics', 'condition_occurrence', 'procedure_occurrence', 'phenotype_labels']) AS table_name)
LEFT JOIN (
    SELECT 'demographics' AS table_name, person_id, true AS is_row FROM demographics_with_ancestry
    UNION ALL SELECT 'condition_occurrence', person_id, true FROM condition_extract
    UNION ALL SELECT 'procedure_occurrence', person_id, true FROM procedure_extract
    UNION ALL SELECT 'phenotype_labels', person_id, true FROM eligible_pairs
) USING (table_name)
LEFT JOIN (FROM deciding_changes WHERE change_type = 'withdraw') USING (person_id)
GROUP BY ALL
