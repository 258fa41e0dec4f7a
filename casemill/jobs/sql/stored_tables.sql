SELECT
    table_name, count(fields) AS n_rows, count(DISTINCT key) AS n_keys,
    coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS n_null_cells
FROM store_headers LEFT JOIN stored_rows USING (table_name)
GROUP BY ALL
