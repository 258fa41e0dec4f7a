SELECT d.*, (SELECT min(ancestry_pred) FROM ancestry_labels a WHERE a.person_id = d.person_id) AS ancestry_pred
FROM demographics_extract d
