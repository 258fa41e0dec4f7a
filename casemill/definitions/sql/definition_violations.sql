WITH ids AS (
    SELECT sheet_name, row_id, translate(cell, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id
    FROM filled_rows JOIN normalized_cells USING (row_id)
    WHERE field_name = 'phenotype_id'
), faults AS (
    SELECT row_id, 1 AS stage, field_name, 'bad_concept_id' AS problem, bad_item AS bad_value
    FROM concept_list_cells WHERE bad_item IS NOT NULL
    UNION ALL
    SELECT row_id, 1, field_name, 'bad_age', bad_text FROM age_cells WHERE bad_text IS NOT NULL
    UNION ALL
    SELECT row_id, 2, field_name, replace(field_name, 'phenotype', 'missing'), NULL
    FROM normalized_cells WHERE starts_with(field_name, 'phenotype') AND cell IS NULL
    UNION ALL
    SELECT row_id, 3, 'case_cond', 'missing_case', NULL
    FROM cell_items WHERE starts_with(field_name, 'case_cond') GROUP BY row_id HAVING max(len(items)) = 0
    UNION ALL
    SELECT row_id, 4, 'phenotype_id', 'taken_id', NULL
    FROM ids a
    WHERE id = 'person_id' OR id IN (SELECT id FROM ids b WHERE b.sheet_name = a.sheet_name AND b.row_id < a.row_id)
)
SELECT
    sheet_name, row_number() OVER (PARTITION BY sheet_name ORDER BY row_id, stage, column_index) AS fault_no,
    row_id, field_name, problem, bad_value
FROM faults
JOIN filled_rows USING (row_id)
JOIN duckdb_columns() ON table_name = 'definition_sheets' AND column_name = field_name
