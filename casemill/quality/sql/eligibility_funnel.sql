SELECT
    step_no, step_name,
    count(*) FILTER (coalesce(list_min(failed), 6) > step_no AND person_id IS NOT NULL) AS n_remaining,
    count(*) FILTER (step_no IN failed) AS n_failing,
    count(*) FILTER (failed = [step_no]) AS n_failing_only
FROM (VALUES (1, 'all'), (2, 'genome'), (3, 'records'), (4, 'ancestry'), (5, 'sex')) AS steps (step_no, step_name)
LEFT JOIN (
    SELECT person_id, unnest([1, 2, 3, 4, 5]) AS step_no, [step FOR step IN [
        if(has_srwgs = 1, 0, 2), if(has_ehr_data = 1, 0, 3), if(ancestry_pred IS NOT NULL, 0, 4),
        if(sex_at_birth IN ('Male', 'Female'), 0, 5)
    ] IF step > 0] AS failed
    FROM demographics_with_ancestry
) USING (step_no)
GROUP BY step_no, step_name
