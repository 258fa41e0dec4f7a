-- The typed rows of the faultless sheets.
SELECT
    sheet_name, row_id, row_number() OVER (PARTITION BY sheet_name ORDER BY row_id) AS definition_no,
    any_value(cell) FILTER (field_name = 'phenotype_id') AS phenotype_id,
    any_value(cell) FILTER (field_name = 'phenotype_name') AS phenotype_name,
    any_value(concept_ids) FILTER (field_name = 'universe_cond') AS universe_cond,
    any_value(icd_codes) FILTER (field_name = 'universe_cond_icd') AS universe_cond_icd,
    any_value(concept_ids) FILTER (field_name = 'universe_proc') AS universe_proc,
    any_value(concept_ids) FILTER (field_name = 'universe_excl_cond') AS universe_excl_cond,
    any_value(icd_codes) FILTER (field_name = 'universe_excl_cond_icd') AS universe_excl_cond_icd,
    any_value(concept_ids) FILTER (field_name = 'universe_excl_proc') AS universe_excl_proc,
    any_value(concept_ids) FILTER (field_name = 'case_cond') AS case_cond,
    any_value(icd_codes) FILTER (field_name = 'case_cond_icd') AS case_cond_icd,
    any_value(concept_ids) FILTER (field_name = 'case_proc') AS case_proc,
    any_value(concept_ids) FILTER (field_name = 'case_excl_cond') AS case_excl_cond,
    any_value(icd_codes) FILTER (field_name = 'case_excl_cond_icd') AS case_excl_cond_icd,
    any_value(concept_ids) FILTER (field_name = 'case_excl_proc') AS case_excl_proc,
    any_value(age) FILTER (field_name = 'case_min_age') AS case_min_age,
    any_value(age) FILTER (field_name = 'case_max_age') AS case_max_age,
    any_value(concept_ids) FILTER (field_name = 'ctrl_excl_cond') AS ctrl_excl_cond,
    any_value(icd_codes) FILTER (field_name = 'ctrl_excl_cond_icd') AS ctrl_excl_cond_icd,
    any_value(concept_ids) FILTER (field_name = 'ctrl_excl_proc') AS ctrl_excl_proc
FROM (SELECT sheet_name, row_id FROM filled_rows ANTI JOIN definition_violations USING (sheet_name))
JOIN normalized_cells USING (row_id)
LEFT JOIN concept_list_cells USING (row_id, field_name)
LEFT JOIN icd_list_cells USING (row_id, field_name)
LEFT JOIN age_cells USING (row_id, field_name)
GROUP BY sheet_name, row_id
