WITH RECURSIVE parents AS (
    SELECT DISTINCT concept_id_1 AS child, concept_id_2 AS parent
    FROM concept_relationship
    WHERE relationship_id = 'Is a' AND invalid_reason IS NULL
), walked (above, below, levels) USING KEY (above, below) AS (
    SELECT parent, child, 1 FROM parents
    UNION ALL
    SELECT DISTINCT parent, below, levels + 1
    FROM walked w JOIN parents ON child = above
    WHERE NOT EXISTS (FROM recurring.walked seen WHERE seen.above = parent AND seen.below = w.below)
)
SELECT
    above AS ancestor_concept_id, below AS descendant_concept_id, levels AS min_levels,
    EXISTS (
        FROM concept_ancestor p WHERE p.ancestor_concept_id = above AND p.descendant_concept_id = below
    ) AS is_published
FROM walked
WHERE above <> below
