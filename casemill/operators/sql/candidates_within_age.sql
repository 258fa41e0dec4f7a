SELECT * FROM case_candidates
INTERSECT
SELECT phenotype_id, person_id
FROM onset_ages JOIN study_definitions USING (phenotype_id)
WHERE onset_age >= coalesce(case_min_age, 0)
    AND (case_max_age IS NULL OR (onset_age <= case_max_age AND NOT isnan(case_max_age)))
