SELECT person_id, ancestry FROM base_universe
