-- The domains are not compared with `=`, which DuckDB would take as the first join to make.
SELECT above.domain_id, ancestor_concept_id, descendant_concept_id, below.concept_name AS descendant_name
FROM concept_ancestor
JOIN standard_concepts above ON above.concept_id = ancestor_concept_id
JOIN standard_concepts below ON below.concept_id = descendant_concept_id
WHERE above.domain_id || below.domain_id IN ('ConditionCondition', 'ProcedureProcedure')
