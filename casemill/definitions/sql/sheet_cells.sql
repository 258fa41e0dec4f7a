SELECT sheet_name, * EXCLUDE (sheet_name) FROM definition_sheets
