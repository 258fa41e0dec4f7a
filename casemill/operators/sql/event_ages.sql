SELECT domain_id, person_id, concept_id, event_date, (event_date - dob) / 365.25::DOUBLE AS age
FROM dated_events LEFT JOIN cb_search_person USING (person_id)
