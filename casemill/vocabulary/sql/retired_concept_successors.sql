WITH RECURSIVE replacements AS (
    SELECT DISTINCT concept_id_1 AS old_id, concept_id_2 AS new_id
    FROM concept_relationship
    WHERE relationship_id = 'Concept replaced by' AND invalid_reason IS NULL
), walked (retired_id, reached_id, hops) USING KEY (retired_id, reached_id) AS (
    SELECT old_id, new_id, 1 FROM replacements
    UNION ALL
    SELECT DISTINCT retired_id, new_id, hops + 1
    FROM walked w JOIN replacements ON old_id = reached_id
    WHERE NOT EXISTS (FROM recurring.walked seen WHERE seen.retired_id = w.retired_id AND seen.reached_id = new_id)
), nearest AS (
    SELECT retired_id, reached_id, hops
    FROM walked JOIN concept ON concept_id = reached_id AND standard_concept = 'S' AND invalid_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY retired_id ORDER BY hops, reached_id) = 1
)
SELECT
    concept_id, reached_id AS successor_id, hops AS n_hops,
    (SELECT count(*) FROM raw_events e WHERE e.concept_id = c.concept_id) AS n_events
FROM concept c LEFT JOIN nearest ON retired_id = concept_id
WHERE invalid_reason IS NOT NULL
