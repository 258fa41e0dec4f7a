SELECT *, 'kept' AS merge_action FROM phenotype_library ANTI JOIN sheet_definitions USING (phenotype_id)
UNION ALL BY NAME
SELECT
    w.* EXCLUDE (sheet_name, row_id, definition_no),
    coalesce(
        l.definition_no,
        (SELECT coalesce(max(definition_no), 0) FROM phenotype_library)
            + row_number() OVER (PARTITION BY l.definition_no ORDER BY row_id)
    ) AS definition_no,
    if(l.definition_no IS NULL, 'inserted', 'updated') AS merge_action
FROM (FROM sheet_definitions QUALIFY row_id = max(row_id) OVER (PARTITION BY phenotype_id)) w
LEFT JOIN phenotype_library l USING (phenotype_id)
