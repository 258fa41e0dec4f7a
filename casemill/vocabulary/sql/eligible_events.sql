SELECT * FROM dated_events JOIN base_universe USING (person_id)
