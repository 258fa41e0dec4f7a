SELECT
    ancestor_id AS concept_id, domain_id, count(DISTINCT r.concept_id) AS n_set_concepts,
    coalesce(sum(e.n_records) FILTER (r.concept_id = ancestor_id), 0)::BIGINT AS n_records,
    count(DISTINCT person_id) FILTER (r.concept_id = ancestor_id) AS n_people,
    coalesce(sum(e.n_records), 0)::BIGINT AS n_set_records, count(DISTINCT person_id) AS n_set_people
FROM rollup_pairs r LEFT JOIN dated_events e USING (domain_id, concept_id)
GROUP BY ancestor_id, domain_id
