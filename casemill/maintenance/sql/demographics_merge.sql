SELECT *, 'kept' AS merge_action FROM demographics_with_ancestry ANTI JOIN deciding_changes USING (person_id)
UNION ALL
SELECT
    person_id, has_whole_genome_variant, has_ehr_data, dob, age_at_consent, sex_at_birth,
    (SELECT min(ancestry_pred) FROM ancestry_labels a WHERE a.person_id = c.person_id),
    if(person_id IN (SELECT person_id FROM cb_search_person), 'updated', 'inserted')
FROM deciding_changes c
WHERE change_type = 'upsert'
