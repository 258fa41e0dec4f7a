SELECT DISTINCT phenotype_id, role, regexp_replace(item, (SELECT edges FROM white_space), '', 'g') AS icd_code
FROM (SELECT phenotype_id, role, unnest(icd) AS item FROM role_lists)
WHERE icd_code <> ''
