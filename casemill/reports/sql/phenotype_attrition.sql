SELECT
    phenotype_id,
    (SELECT count(*) FROM base_universe) AS n_base,
    (SELECT count(*) FROM with_universe_condition WHERE phenotype_id = d.phenotype_id) AS n_with_condition,
    (SELECT count(*) FROM with_universe_procedure WHERE phenotype_id = d.phenotype_id) AS n_with_procedure,
    (SELECT count(*) FROM phenotype_universe WHERE phenotype_id = d.phenotype_id) AS n_universe,
    (SELECT count(*) FROM case_candidates WHERE phenotype_id = d.phenotype_id) AS n_case_candidates,
    (SELECT count(*) FROM candidates_within_age WHERE phenotype_id = d.phenotype_id) AS n_age_ok,
    (SELECT count(*) FROM final_cases WHERE phenotype_id = d.phenotype_id) AS n_cases,
    (SELECT count(*) FROM control_candidates WHERE phenotype_id = d.phenotype_id) AS n_control_candidates,
    (SELECT count(*) FROM final_controls WHERE phenotype_id = d.phenotype_id) AS n_controls
FROM study_definitions d
