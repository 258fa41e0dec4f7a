SELECT row_number() OVER (ORDER BY person_id) AS row_no, person_id FROM base_universe
