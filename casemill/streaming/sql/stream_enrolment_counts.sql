-- use demographics_merge as study_people
SELECT * FROM masked_counts
