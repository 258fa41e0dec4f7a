SELECT phenotype_id, role, s.domain_id, e.concept_id, bool_or(e.concept_id = seed_id) AS is_seed
FROM concept_seeds s JOIN seed_expansions e ON e.domain_id = s.domain_id AND seed_id = s.concept_id
GROUP BY ALL
