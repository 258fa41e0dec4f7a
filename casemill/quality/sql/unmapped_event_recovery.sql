WITH dropped AS (
    SELECT * FROM raw_events ANTI JOIN standard_concepts USING (domain_id, concept_id)
), targets AS (
    SELECT domain_id, concept_id_1 AS from_id, concept_id_2 AS target_id
    FROM concept_relationship JOIN standard_concepts ON concept_id = concept_id_2
    WHERE relationship_id = 'Maps to' AND invalid_reason IS NULL
)
SELECT DISTINCT domain_id, occurrence_id, target_id AS concept_id, person_id, event_date, mapped_from
FROM (
    SELECT *, concept_id AS from_id, 'concept' AS mapped_from FROM dropped
    UNION ALL
    SELECT *, source_concept_id, 'source' FROM dropped
)
JOIN targets USING (domain_id, from_id)
QUALIFY mapped_from = min(mapped_from) OVER (PARTITION BY domain_id, occurrence_id)
