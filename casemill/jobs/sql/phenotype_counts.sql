SELECT row_number() OVER (ORDER BY definition_no, phenotype_id, ancestry) AS row_no, m.*
FROM masked_counts m JOIN study_definitions USING (phenotype_id)
