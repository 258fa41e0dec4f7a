SELECT row_id, field_name, items AS icd_codes FROM cell_items WHERE ends_with(field_name, '_icd')
