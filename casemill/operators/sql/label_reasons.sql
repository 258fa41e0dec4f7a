SELECT *, 'no_universe_condition' AS reason FROM (FROM eligible_pairs EXCEPT FROM with_universe_condition)
UNION ALL
SELECT *, 'no_universe_procedure' FROM (FROM with_universe_condition EXCEPT FROM with_universe_procedure)
UNION ALL
SELECT *, 'universe_excluded' FROM (FROM with_universe_procedure EXCEPT FROM phenotype_universe)
UNION ALL
SELECT phenotype_id, person_id, if(dob IS NULL, 'age_unknown', 'age_outside')
FROM (FROM case_candidates EXCEPT FROM candidates_within_age) JOIN base_universe USING (person_id)
UNION ALL
SELECT *, 'case_excluded' FROM (FROM candidates_within_age EXCEPT FROM final_cases)
UNION ALL
SELECT *, 'control_excluded' FROM (FROM control_candidates EXCEPT FROM final_controls)
