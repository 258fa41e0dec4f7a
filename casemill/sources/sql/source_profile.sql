SELECT
    table_name, column_name, count(p.column_name) AS n_rows, n_rows - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    if(contains(data_type, 'INT'), min(TRY_CAST(cell AS BIGINT))::VARCHAR, min(cell)) AS min_value,
    if(contains(data_type, 'INT'), max(TRY_CAST(cell AS BIGINT))::VARCHAR, max(cell)) AS max_value
FROM duckdb_columns() LEFT JOIN profiled_cells p USING (table_name, column_name)
WHERE data_type <> 'TIMESTAMP' AND table_name IN (
    'condition_occurrence', 'procedure_occurrence', 'concept', 'concept_ancestor', 'concept_relationship',
    'cb_search_person'
)
GROUP BY table_name, column_name, data_type
