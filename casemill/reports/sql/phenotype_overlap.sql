WITH shared AS (
    SELECT
        a.phenotype_id AS phenotype_a, b.phenotype_id AS phenotype_b,
        a.status AS in_a, b.status AS in_b, count(*) AS n
    FROM statuses a JOIN statuses b ON a.person_id = b.person_id AND a.phenotype_id < b.phenotype_id
    GROUP BY ALL
)
SELECT
    phenotype_a, phenotype_b,
    sum(if(in_a = 1 AND in_b = 1, n, 0))::BIGINT AS n_case_case,
    sum(if(in_a = 1 AND in_b = 0, n, 0))::BIGINT AS n_case_control,
    sum(if(in_a = 0 AND in_b = 1, n, 0))::BIGINT AS n_control_case,
    sum(if(in_a = 0 AND in_b = 0, n, 0))::BIGINT AS n_control_control,
    n_case_case / sum(n) FILTER (in_a = 1 OR in_b = 1) AS case_jaccard
FROM (
    SELECT a.phenotype_id AS phenotype_a, b.phenotype_id AS phenotype_b
    FROM study_definitions a JOIN study_definitions b ON a.phenotype_id < b.phenotype_id
)
LEFT JOIN shared USING (phenotype_a, phenotype_b)
GROUP BY phenotype_a, phenotype_b
