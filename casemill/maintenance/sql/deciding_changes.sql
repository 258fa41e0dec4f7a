SELECT DISTINCT ON (person_id) *
FROM person_updates
WHERE change_type IN ('upsert', 'withdraw')
ORDER BY person_id, changed_at DESC, update_id DESC
