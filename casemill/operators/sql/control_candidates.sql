SELECT * FROM phenotype_universe EXCEPT SELECT * FROM case_candidates
