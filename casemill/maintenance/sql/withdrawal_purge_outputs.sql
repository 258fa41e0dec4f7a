WITH records AS (
    SELECT 'phenotype_matrix' AS output_name, person_id FROM base_universe
    UNION ALL SELECT 'covariate_export', person_id FROM base_universe
    UNION ALL SELECT 'stream_store_ingest', person_id FROM stream_store_ingest
    UNION ALL SELECT 'stream_occurrence_summary', person_id FROM stream_occurrence_summary
    UNION ALL SELECT 'stream_phenotype_labels', person_id FROM eligible_pairs
    UNION ALL SELECT 'run_study', person_id FROM base_universe, (SELECT DISTINCT sheet_name FROM sheet_definitions)
    UNION ALL SELECT 'rejected_events', any_value(person_id)
    FROM raw_events ANTI JOIN standard_concepts USING (domain_id, concept_id)
    GROUP BY domain_id, occurrence_id
)
SELECT
    output_name, count(r.output_name) AS n_before, count(r.output_name) - count(change_type) AS n_after,
    count(DISTINCT person_id) FILTER (change_type IS NOT NULL) AS n_people_removed
FROM (
    SELECT unnest([
        'phenotype_matrix', 'covariate_export', 'stream_store_ingest', 'stream_occurrence_summary',
        'stream_phenotype_labels', 'run_study', 'rejected_events'
    ]) AS output_name
)
LEFT JOIN records r USING (output_name)
LEFT JOIN (FROM deciding_changes WHERE change_type = 'withdraw') USING (person_id)
GROUP BY ALL
