SELECT
    phenotype_id, status,
    row_number() OVER (
        PARTITION BY phenotype_id, status ORDER BY sha256(phenotype_id || ':' || person_id), person_id
    )::INTEGER AS draw_no,
    person_id
FROM statuses
WHERE status IS NOT NULL
QUALIFY draw_no <= 25
