SELECT phenotype_id, 'universe' AS role, universe_cond AS cond, universe_cond_icd AS icd, universe_proc AS proc
FROM study_definitions
UNION ALL
SELECT phenotype_id, 'universe_excl', universe_excl_cond, universe_excl_cond_icd, universe_excl_proc
FROM study_definitions
UNION ALL
SELECT phenotype_id, 'case', case_cond, case_cond_icd, case_proc FROM study_definitions
UNION ALL
SELECT phenotype_id, 'case_excl', case_excl_cond, case_excl_cond_icd, case_excl_proc FROM study_definitions
UNION ALL
SELECT phenotype_id, 'ctrl_excl', ctrl_excl_cond, ctrl_excl_cond_icd, ctrl_excl_proc FROM study_definitions
