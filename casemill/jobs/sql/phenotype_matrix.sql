SELECT 1::BIGINT AS line_no, concat_ws(chr(9), 'person_id', string_agg(
    if(regexp_matches(phenotype_id, '[\t"\r\n]'), '"' || replace(phenotype_id, '"', '""') || '"', phenotype_id),
    chr(9) ORDER BY definition_no, phenotype_id)) AS line_text
FROM study_definitions
UNION ALL
SELECT row_no + 1, concat_ws(chr(9), person_id, cells)
FROM matrix_order
LEFT JOIN (
    SELECT person_id, string_agg(coalesce(status::VARCHAR, 'NA'), chr(9) ORDER BY definition_no, phenotype_id) AS cells
    FROM statuses JOIN study_definitions USING (phenotype_id)
    GROUP BY person_id
) USING (person_id)
