SELECT DISTINCT * EXCLUDE (concept_id) FROM matching_events
