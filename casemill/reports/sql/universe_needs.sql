-- In how many domains a phenotype's universe requires a match.
SELECT phenotype_id, count(DISTINCT domain_id) AS n_needed FROM concept_seeds WHERE role = 'universe' GROUP BY ALL
