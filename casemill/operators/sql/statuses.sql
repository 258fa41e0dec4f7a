SELECT phenotype_id, person_id, status
FROM eligible_pairs
LEFT JOIN (SELECT *, 1 AS status FROM final_cases UNION ALL SELECT *, 0 FROM final_controls)
    USING (phenotype_id, person_id)
