SELECT
    phenotype_id, ancestry, count(*) AS n_cases, count(*) FILTER (n_dates = 1) AS n_single_date,
    avg(onset_age) AS mean_age, min(onset_age) AS min_age, quantile_cont(onset_age, 0.25) AS q1_age,
    quantile_cont(onset_age, 0.5) AS median_age, quantile_cont(onset_age, 0.75) AS q3_age, max(onset_age) AS max_age
FROM case_cohort
GROUP BY ALL
