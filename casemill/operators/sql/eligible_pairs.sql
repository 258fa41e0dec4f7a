SELECT unnest((SELECT list(phenotype_id) FROM study_definitions)) AS phenotype_id, person_id
FROM base_universe
