-- use definitions_old_and_new as study_definitions
SELECT u.phenotype_id, n.person_id, o.status AS old_status, n.status AS new_status, merge_action
FROM library_upsert u
JOIN statuses n ON n.phenotype_id = 'new:' || u.phenotype_id
LEFT JOIN statuses o ON o.phenotype_id = 'old:' || u.phenotype_id AND o.person_id = n.person_id
WHERE o.status IS DISTINCT FROM n.status
