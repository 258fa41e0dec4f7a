SELECT
    phenotype_id, role, domain_id, person_id, min_date, max_date,
    (min_date - dob) / 365.25::DOUBLE AS min_age, (max_date - dob) / 365.25::DOUBLE AS max_age, n_dates
FROM occurrence_with_dob
