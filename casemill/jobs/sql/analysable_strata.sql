SELECT
    phenotype_id, ancestry, n_cases, n_controls,
    (SELECT count(*) FROM base_universe b WHERE b.ancestry = c.ancestry) - n_cases - n_controls AS n_missing,
    n_cases / (n_cases + n_controls) AS case_fraction, 4 / (1 / n_cases + 1 / n_controls) AS n_effective
FROM ancestry_counts c
WHERE n_cases >= 20 AND n_controls >= 20
