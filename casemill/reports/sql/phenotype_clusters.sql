WITH RECURSIVE links AS (
    SELECT unnest([phenotype_a, phenotype_b]) AS member, unnest([phenotype_b, phenotype_a]) AS neighbour
    FROM phenotype_overlap
    WHERE case_jaccard >= 0.5
), reached (phenotype_id, member) AS (
    SELECT phenotype_id, phenotype_id FROM study_definitions
    UNION
    SELECT phenotype_id, neighbour FROM reached JOIN links USING (member)
)
SELECT
    r.phenotype_id, own.n_cases, first(member ORDER BY other.n_cases DESC, member) AS representative_id,
    count(*) AS cluster_size
FROM reached r
JOIN phenotype_attrition own ON own.phenotype_id = r.phenotype_id
JOIN phenotype_attrition other ON other.phenotype_id = member
GROUP BY ALL
