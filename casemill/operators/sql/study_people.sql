-- The people who are considered for labelling.
SELECT * FROM demographics_with_ancestry
