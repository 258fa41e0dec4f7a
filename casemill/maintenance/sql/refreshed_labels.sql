-- use definitions_by_row as study_definitions
-- use demographics_merge as study_people
SELECT * FROM run_study
