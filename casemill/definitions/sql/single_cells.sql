SELECT row_id, field_name, cell
FROM sheet_cells UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (sheet_name, row_id))))
