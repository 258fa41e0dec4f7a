SELECT * EXCLUDE (row_id) FROM sheet_definitions
